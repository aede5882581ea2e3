"""Batch reference implementations of status histories and the accrual ledger."""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

from stallwise.plans.imports.layouts import ACCRUALS, ORDERS
from tests.by_hand.cells import day, leading, md5
from tests.by_hand.files import parse_export, find_header


def status_versions(order_lines: list[dict], exports: list[dict]) -> list[tuple]:
    events = [
        ((line["loaded_at"], 0, line["line_id"], 0), line) for line in order_lines
    ]
    for file in exports:
        header, *rows = parse_export(file) or [[]]
        column_indices = {
            name: find_header(header, ORDERS, name)[1] for name in ORDERS.aliases
        }
        if all(column_indices[name] is not None for name in ORDERS.hash_columns):
            for n, row in enumerate(rows):
                line = {
                    name: dict(enumerate(row)).get(index)
                    for name, index in column_indices.items()
                }
                events.append(((file["received_at"], 1, file["file_id"], n), line))

    history_by_hash = defaultdict(list)
    for sort_key, line in sorted(events, key=lambda event: event[0]):
        if status := (line["status"] or "").strip():
            row_hash = md5([line[name] for name in ORDERS.hash_columns], "\x1f")
            history_by_hash[row_hash].append((status, sort_key[0]))
    return [
        (row_hash, *run)
        for row_hash, history in history_by_hash.items()
        for run in consecutive_runs(history)
    ]


def consecutive_runs(values_and_times: list[tuple]) -> list[tuple]:
    """Return the sequence number, value, start, end and length of each run of equal values."""
    runs = [list(run) for _, run in groupby(values_and_times, key=lambda pair: pair[0])]
    end_times = [*(run[0][1] for run in runs[1:]), None]
    return [
        (n, *run[0], end, len(run))
        for n, (run, end) in enumerate(zip(runs, end_times), 1)
    ]


def accrual_ledger(accruals: list[dict]) -> list[tuple]:
    groups = defaultdict(lambda: defaultdict(list))
    totals = {}
    for row in accruals:
        accrual_date, row_hash = day(row["accrual_date"]), md5(
            [row[n] for n in ACCRUALS.hash_columns], "|"
        )
        is_late = (
            accrual_date is not None
            and (row["loaded_at"].date() - accrual_date).days > 7
        )
        groups[accrual_date, (row["accrual_type"] or "").strip()][row_hash].append(
            is_late
        )
        totals[row_hash] = leading(row["total"])
    return [
        (
            *key,
            sum(map(len, late_flags_by_hash.values())),
            len(late_flags_by_hash),
            sum(totals[row_hash] for row_hash in late_flags_by_hash),
            sum(map(sum, late_flags_by_hash.values())),
            sum(map(all, late_flags_by_hash.values())),
        )
        for key, late_flags_by_hash in groups.items()
    ]
