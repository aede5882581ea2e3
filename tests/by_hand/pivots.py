"""Reference implementation that evaluates saved pivot layouts over lists of documents."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from statistics import fmean

from tests.by_hand.cells import leading, read_stored_rows

AGGREGATES = {"sum": sum, "avg": fmean, "count": len, "min": min, "max": max}

# Python equivalents of the sample profiles' formulas. ``s`` sums a field within the pivot cell.
FORMULAS = {
    "DIV(money_spent + cpc_money_spent, orders_money) * 100": lambda s: (
        s("orders_money")
        and (s("money_spent") + s("cpc_money_spent")) / s("orders_money") * 100
    ),
    "IFERROR(money_spent / click_count, -1)": lambda s: (
        s("money_spent") / s("click_count") if s("click_count") else -1
    ),
    "(orders_money + models_money - money_spent) / order_count": lambda s: (
        (s("orders_money") + s("models_money") - s("money_spent")) / s("order_count")
    ),
    "1 + click_count / view_count": lambda s: 1 + s("click_count") / s("view_count"),
}


def expected_profile_cells(data_dir: str, unusable: set[str]) -> Iterator[tuple]:
    """Yield the pivot cells of all saved profiles except those named in ``unusable``."""
    profiles = {}
    for request in read_stored_rows(data_dir, "pivot_profiles"):
        if request["ad_kind"] and request["profile_name"]:
            spec = request["spec"] if request["request"] == "save" else None
            profiles[request["ad_kind"], request["profile_name"]] = spec
    for (kind, name), spec in profiles.items():
        if spec and name not in unusable and json.loads(spec).get("viewMode") != "raw":
            documents = read_stored_rows(data_dir, "ad_stats", ad_kind=kind)
            yield from (
                (kind, name, *cell) for cell in _cells(documents, json.loads(spec))
            )


def _cells(documents: list[dict], spec: dict) -> Iterator[tuple]:
    layout, groups = spec["layout"], defaultdict(list)
    for document in documents:
        row_key, col_key = (
            tuple(document[f] or "" for f in layout[axis]) for axis in ("rows", "cols")
        )
        for depth in (
            range(len(row_key) + 1)
            if spec.get("subtotalEnabled")
            else {0, len(row_key)}
        ):
            groups[row_key[:depth], col_key].append(document)
    row_keys, col_keys = map(set, zip(*groups, strict=True)) if groups else ((), ())
    for row_key in row_keys:
        for col_key in col_keys:
            for metric in layout["vals"]:
                value = _compute_metric(groups[row_key, col_key], metric, spec)
                label = f"{metric['field']} {metric['agg']}"
                yield len(row_key), "\x01".join(row_key), "\x01".join(
                    col_key
                ), label, value


def _compute_metric(documents: list[dict], metric: dict, spec: dict) -> float | None:
    def parse_values(field: str) -> list[float]:
        return [leading(document[field]) for document in documents]

    formula = {entry["name"]: entry["expr"] for entry in spec["formulas"]}.get(
        metric["field"]
    )
    if formula is None:
        return float(
            AGGREGATES[metric["agg"]](parse_values(metric["field"])) if documents else 0
        )
    try:
        return float(FORMULAS[formula](lambda field: sum(parse_values(field))))
    except ZeroDivisionError:
        return float(spec["iferrorFallback"]) if spec["iferrorAllEnabled"] else None
