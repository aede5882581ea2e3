"""Layouts of the marketplace's export files: header aliases and deduplication keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallwise.errors import MissingColumnsError
from stallwise.functions.keys import UNIT_SEPARATOR, row_hash
from stallwise.functions.text import trimmed
from stallwise.operators.columns import to_sql_literal

SEPARATOR = ";"


@dataclass(frozen=True)
class ExportLayout:
    """Column mapping and parsing options for one export type.

    ``aliases`` lists each column's headers in priority order. ``hash_columns`` form the
    deduplication key. ``day_column`` holds the row's date and ``id_column`` its stored ID. With
    ``loose_headers``, headers are trimmed and may match an alias by substring. With
    ``date_cells``, workbook date cells are read as ``yyyy-MM-dd`` instead of as serial numbers.
    ``typed_days`` are date columns stored alongside their source columns for filter pushdown.
    Use :func:`dataclasses.replace` to create a variant, e.g. with different hash columns.
    """

    kind: str
    aliases: Mapping[str, Sequence[str]]
    hash_columns: Sequence[str]
    hash_separator: str
    day_column: str
    id_column: str
    loose_headers: bool = False
    workbooks: bool = False
    date_cells: bool = False
    typed_days: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := [
            c for c in (*self.hash_columns, self.day_column) if c not in self.aliases
        ]:
            raise MissingColumnsError(f"the {self.kind} layout", unknown)

    def row_hash(self) -> Column:
        """Hash the raw values of the deduplication key columns."""
        return row_hash(self.hash_columns, self.hash_separator)

    def comparable(self, header: Column) -> Column:
        """Normalize a file's headers for alias matching."""
        return F.transform(
            header, lambda name: F.lower(trimmed(name) if self.loose_headers else name)
        )

    def places(self, headers: Column, exact: bool = False) -> Column:
        """Return each column's 1-based position in the normalized ``headers``, or null if missing.

        Uses the highest-priority alias with an exact match, and the leftmost of duplicate headers.
        With ``loose_headers``, falls back to substring matching unless ``exact`` is set.
        """

        def find_substring_match(alias: Column) -> Column:
            return F.array_position(
                F.transform(headers, lambda name: name.contains(alias)), True
            )

        def find_position(aliases: Column) -> Column:
            matches = F.transform(
                aliases, lambda alias: F.array_position(headers, alias)
            )
            if self.loose_headers and not exact:
                matches = F.concat(matches, F.transform(aliases, find_substring_match))
            return F.get(F.array_remove(matches, 0), 0).cast("int")

        alias_lists = (
            ", ".join(to_sql_literal(name.lower()) for name in names)
            for names in self.aliases.values()
        )
        return F.transform(
            F.expr(
                f"array({', '.join(f'array({literals})' for literals in alias_lists)})"
            ),
            find_position,
        )

    def unused(self, header: Column) -> Column:
        """Return a file's distinct headers that are not mapped to a layout column."""
        positions = F.transform(
            F.array(self.comparable(header)), lambda normalized: self.places(normalized)
        )[0]
        return F.array_except(
            header, F.transform(positions, lambda pos: F.get(header, pos - 1))
        )


# Known header aliases for order exports, in priority order.
ORDERS = ExportLayout(
    kind="orders",
    aliases={
        "order_no": (
            "订单号码",
            "订单号",
            "订单编号",
            "订单ID",
            "订单No",
            "order",
            "order id",
        ),
        "shipment_no": (
            "发货号码",
            "发货号",
            "发运号码",
            "运单号",
            "物流号",
            "shipment",
            "tracking id",
        ),
        "processed_at": (
            "正在处理中",
            "创建时间",
            "下单时间",
            "处理时间",
            "订单时间",
            "processing time",
        ),
        "status": ("状态",),
        "product_id": ("Product ID",),
        "seller_code": ("货号", "SKU", "货品编码", "商品编码", "product code"),
        "item_name": ("商品名称",),
        "delivery_cluster": ("配送集群",),
        "qty": ("数量",),
        "price": ("您的价格",),
        "shipped_amount": ("发货的金额",),
    },
    hash_columns=("order_no", "shipment_no", "processed_at", "seller_code"),
    hash_separator=UNIT_SEPARATOR,
    day_column="processed_at",
    id_column="line_id",
)

# Known header aliases for accrual reports, in priority order.
ACCRUALS = ExportLayout(
    kind="accruals",
    aliases={
        "accrual_date": ("Дата начисления", "Дата", "Дата операции"),
        "accrual_type": ("Тип начисления", "Тип", "Тип услуги"),
        "shipment_or_service": (
            "Номер отправления или идентификатор услуги",
            "Номер отправления",
            "Идентификатор услуги",
            "Отправление/услуга",
        ),
        "accepted_on": ("Дата принятия заказа в обработку или оказания услуги",),
        "sku": ("SKU", "Артикул SKU", "ИД SKU", "Артикул"),
        "item_name": (
            "Название товара или услуги",
            "Название товара",
            "Название услуги",
            "Наименование",
        ),
        "total": ("Итого, руб.", "Итого, руб", "Итого руб.", "Итого"),
        "logistics": ("Логистика",),
        "avg_hours": ("Среднее время доставки, часы",),
    },
    hash_columns=(
        "accrual_date",
        "accrual_type",
        "shipment_or_service",
        "sku",
        "item_name",
        "total",
    ),
    hash_separator="|",
    day_column="accrual_date",
    id_column="accrual_id",
    loose_headers=True,
    workbooks=True,
    typed_days={"accepted_day": "accepted_on"},
)
