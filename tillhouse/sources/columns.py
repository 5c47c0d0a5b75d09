"""The denormalized sale schema shared by all sources."""

from __future__ import annotations

# The 50 sale columns in file order, with the types of the typed source.
SALE_COLUMNS = {
    "id": "bigint",
    "customer_first_name": "string",
    "customer_last_name": "string",
    "customer_age": "int",
    "customer_email": "string",
    "customer_country": "string",
    "customer_postal_code": "string",
    "customer_pet_type": "string",
    "customer_pet_name": "string",
    "customer_pet_breed": "string",
    "seller_first_name": "string",
    "seller_last_name": "string",
    "seller_email": "string",
    "seller_country": "string",
    "seller_postal_code": "string",
    "product_name": "string",
    "product_category": "string",
    "product_price": "decimal(18,2)",
    "product_quantity": "int",
    "sale_date": "date",
    "sale_customer_id": "bigint",
    "sale_seller_id": "bigint",
    "sale_product_id": "bigint",
    "sale_quantity": "int",
    "sale_total_price": "decimal(18,2)",
    "store_name": "string",
    "store_location": "string",
    "store_city": "string",
    "store_state": "string",
    "store_country": "string",
    "store_phone": "string",
    "store_email": "string",
    "pet_category": "string",
    "product_weight": "decimal(18,2)",
    "product_color": "string",
    "product_size": "string",
    "product_brand": "string",
    "product_material": "string",
    "product_description": "string",
    "product_rating": "decimal(10,2)",
    "product_reviews": "bigint",
    "product_release_date": "date",
    "product_expiry_date": "date",
    "supplier_name": "string",
    "supplier_contact": "string",
    "supplier_email": "string",
    "supplier_phone": "string",
    "supplier_address": "string",
    "supplier_city": "string",
    "supplier_country": "string",
}

OPTIONAL_COLUMNS = ("customer_postal_code", "seller_postal_code", "store_state")
MANDATORY_COLUMNS = tuple(name for name in SALE_COLUMNS if name not in OPTIONAL_COLUMNS)

# The twelve numeric and three date columns, which must be parsed from the all-string sources.
PARSED_COLUMNS = {
    name: dtype for name, dtype in SALE_COLUMNS.items() if dtype != "string"
}

TEXT_COLUMNS = dict.fromkeys(SALE_COLUMNS, "string")

# Staging uses maximum-precision decimals, so it can hold any number from the all-string source.
_WIDENED_TYPES = {
    "int": "decimal(38,0)",
    "bigint": "decimal(38,0)",
    "decimal(10,2)": "decimal(38,2)",
    "decimal(18,2)": "decimal(38,2)",
}
STAGING_COLUMNS = {
    name: _WIDENED_TYPES.get(dtype, dtype) for name, dtype in SALE_COLUMNS.items()
}

# The natural key column of each entity. The point-of-sale ids are not valid keys.
NATURAL_KEYS = {
    "customer": "customer_email",
    "seller": "seller_email",
    "product": "product_name",
    "store": "store_name",
    "supplier": "supplier_name",
}
