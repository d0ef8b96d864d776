"""Declared schemas of the source extracts.

Reading with a declared schema (rather than inferring one) pins column types
and lets Spark prune columns and push filters into the Parquet scan.
"""

# Source tables of the sales system and the inspectorate, as DDL.
SOURCE_DDL = {
    "categories": "category_id int, category_name string, parent_id int",
    "product_models": "model_id int, model_name string",
    "territories": (
        "territory_id int, territory_name string, country_code string, territory_group string, "
        "sales_ytd decimal(19,4), cost_ytd decimal(19,4)"
    ),
    "ship_methods": "ship_method_id int, method_name string, ship_base decimal(19,4), ship_rate decimal(19,4)",
    "products": (
        "product_id bigint, product_name string, product_number string, color string, size string, "
        "weight decimal(8,2), standard_cost decimal(19,4), list_price decimal(19,4), category_id int, "
        "model_id int, model_year int, modified_at timestamp_ntz"
    ),
    "shoppers": (
        "customer_id bigint, territory_id int, first_name string, last_name string, phone string, "
        "email string, street string, city string, state string, zip_code string, modified_at timestamp_ntz"
    ),
    "order_headers": (
        "order_id bigint, customer_id bigint, territory_id int, ship_method_id int, "
        "order_date timestamp_ntz, ship_date timestamp_ntz, status string, comment string, "
        "modified_at timestamp_ntz"
    ),
    "order_lines": (
        "order_id bigint, line_no int, product_id bigint, quantity int, unit_price decimal(19,4), "
        "discount decimal(4,2), line_total decimal(38,6), carrier_tracking string, modified_at timestamp_ntz"
    ),
    "employees": (
        "employee_id int, full_name string, personal_number string, address string, specialty string, "
        "hired_at timestamp_ntz"
    ),
    "polluters": (
        "polluter_id bigint, tax_number string, polluter_name string, address string, registered_at timestamp_ntz"
    ),
    "proceedings": (
        "proceeding_id bigint, report_id bigint, inspector_id int, polluter_id bigint, "
        "proceeding_date timestamp_ntz, notes string"
    ),
    "proceeding_violations": "proceeding_id bigint, violation_id int, fine decimal(10,2)",
}

# Business keys of the sources: the rows a key names are copies of each other
# in a clean extract.
SOURCE_KEYS = {
    "categories": ("category_id",),
    "product_models": ("model_id",),
    "territories": ("territory_id",),
    "ship_methods": ("ship_method_id",),
    "products": ("product_id",),
    "shoppers": ("customer_id",),
    "order_headers": ("order_id",),
    "order_lines": ("order_id", "line_no"),
    "employees": ("employee_id",),
    "polluters": ("polluter_id",),
    "proceedings": ("proceeding_id",),
    "proceeding_violations": ("proceeding_id", "violation_id"),
}

SOURCE_TABLES = tuple(SOURCE_DDL)

# Customer states taken at different times: a source of the customer history
# only, and not part of an extract of the operational tables.
SOURCE_DDL["shopper_extracts"] = (
    "customer_id bigint, extracted_at timestamp_ntz, first_name string, last_name string, phone string, "
    "email string, street string, city string, state string, zip_code string"
)

