"""The six dimensions: one row per natural key, with consecutive ids in natural key order."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tillhouse.concurrency import map_concurrently
from tillhouse.functions.money import MONEY_TYPE
from tillhouse.operators.lookup import join_lookup
from tillhouse.operators.members import aggregate_by_key
from tillhouse.operators.ordering import number_rows
from tillhouse.store import Store, Table


@dataclass(frozen=True, eq=False)
class Dimension:
    """Definition of a dimension table derived from denormalized sales.

    The table's first column is its surrogate key. ``key`` lists the sales columns that form the
    natural key, and ``parent`` is the dimension it references by foreign key. All other columns
    are attributes, read from the sales column of the same name unless mapped in ``sale_columns``.
    """

    table: Table
    key: tuple[str, ...]
    parent: Dimension | None = None
    sale_columns: Mapping[str, str] = field(default_factory=dict)

    @property
    def id_column(self) -> str:
        return next(iter(self.table.columns))

    @property
    def attributes(self) -> list[str]:
        """The sales columns needed in addition to ``key``, including the parent's natural key."""
        columns = [
            self.sale_columns.get(name, name) for name in list(self.table.columns)[1:]
        ]
        if self.parent:
            columns.remove(self.parent.id_column)
            columns.extend(self.parent.key)
        return [name for name in columns if name not in self.key]

    @property
    def stored_key(self) -> list[str]:
        """The natural key columns as stored, with the parent's id replacing its natural key."""
        column_mapping = self._own_names()
        if self.parent:
            column_mapping.update(dict.fromkeys(self.parent.key, self.parent.id_column))
        return [column_mapping.get(name, name) for name in self.key]

    def members(self, sales: DataFrame) -> DataFrame:
        """Return one row per natural key, with the minimum value of each attribute."""
        return aggregate_by_key(sales, self.key, self.attributes)

    def linked(self, members: DataFrame, parent_ids: DataFrame | None) -> DataFrame:
        """Add the parent foreign key, if any, and rename columns to match the table schema.

        The foreign key is looked up once per dimension member rather than once per sale.
        """
        if self.parent:
            members = join_lookup(members, parent_ids, self.parent.key)
        return members.withColumnsRenamed(self._own_names())

    def ids(self, df: DataFrame) -> DataFrame:
        """Select the natural and surrogate keys from the dimension rows in ``df``."""
        return df.select(*self.stored_key, self.id_column)

    def stored_ids(self, store: Store) -> DataFrame:
        """Read the natural and surrogate keys from the stored table."""
        return self.ids(store.read(self.table))

    def ids_from_sales(self, sales: DataFrame) -> DataFrame:
        """Map natural keys to the surrogate keys that a rebuild from ``sales`` would assign."""
        return number_rows(sales.select(*self.key).distinct(), self.key, self.id_column)

    def numbered(self, sales: DataFrame) -> DataFrame:
        """Return the dimension members with surrogate keys assigned."""
        return number_rows(self.members(sales), self.key, self.id_column)

    def write(self, store: Store, sales: DataFrame) -> DataFrame:
        """Overwrite only this table, deriving parent foreign keys from ``sales``."""
        steps = [
            self.numbered,
            self.parent.ids_from_sales if self.parent else lambda _: None,
        ]
        members, parent_ids = map_concurrently(
            store.spark, lambda step: step(sales), steps
        )
        return store.replace(self.table, self.linked(members, parent_ids))

    def _own_names(self) -> dict[str, str]:
        return {
            source_name: target_name
            for target_name, source_name in self.sale_columns.items()
        }


def _table(name: str, **columns: str) -> Table:
    return Table("dwh", name, columns)


SUPPLIERS = Dimension(
    _table(
        "dim_suppliers",
        supplier_id="bigint",
        supplier_name="string",
        supplier_contact="string",
        supplier_email="string",
        supplier_phone="string",
        supplier_address="string",
        supplier_city="string",
        supplier_country="string",
    ),
    key=("supplier_name",),
)

STORES = Dimension(
    _table(
        "dim_stores",
        store_id="bigint",
        store_name="string",
        store_location="string",
        store_city="string",
        store_state="string",
        store_country="string",
        store_phone="string",
        store_email="string",
    ),
    key=("store_name",),
)

# Customers are partitioned by id range, so a merge rewrites only the affected partitions.
CUSTOMERS_PER_BLOCK = 1_000_000

CUSTOMERS = Dimension(
    Table(
        "dwh",
        "dim_customers",
        {
            "customer_id": "bigint",
            "customer_first_name": "string",
            "customer_last_name": "string",
            "customer_email": "string",
            "customer_age": "int",
            "customer_country": "string",
            "customer_postal_code": "string",
        },
        partitions={"id_block": f"customer_id div {CUSTOMERS_PER_BLOCK}"},
    ),
    key=("customer_email",),
)

SELLERS = Dimension(
    _table(
        "dim_sellers",
        seller_id="bigint",
        seller_first_name="string",
        seller_last_name="string",
        seller_email="string",
        store_id="bigint",
    ),
    key=("seller_email",),
    parent=STORES,
)

PRODUCTS = Dimension(
    _table(
        "dim_products",
        product_id="bigint",
        product_name="string",
        product_category="string",
        product_brand="string",
        product_price=MONEY_TYPE,
        supplier_id="bigint",
    ),
    key=("product_name",),
    parent=SUPPLIERS,
)

PETS = Dimension(
    _table(
        "dim_pets",
        pet_id="bigint",
        pet_name="string",
        pet_type="string",
        pet_breed="string",
        customer_id="bigint",
    ),
    key=("customer_email", "customer_pet_name"),
    parent=CUSTOMERS,
    sale_columns={
        "pet_name": "customer_pet_name",
        "pet_type": "customer_pet_type",
        "pet_breed": "customer_pet_breed",
    },
)

PARENT_DIMENSIONS = (SUPPLIERS, STORES, CUSTOMERS)
CHILD_DIMENSIONS = (SELLERS, PRODUCTS, PETS)
DIMENSIONS = (*PARENT_DIMENSIONS, *CHILD_DIMENSIONS)
