"""Declared schemas of the warehouse tables and their staging tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()
MONEY = T.DecimalType(19, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The seven fields of a captured sales row, in the order the site lists them.
EXTRACT_FIELDS = [
    "parcel_id",
    "tax_map_id",
    "owner_name",
    "property_address",
    "sales_date",
    "sales_amount",
    "land_use_description",
]

# Header names of the site's CSV export, in the same order as EXTRACT_FIELDS.
CSV_HEADER = [
    "ParcelID",
    "TaxMapID",
    "OwnerName",
    "PropertyAddress",
    "SalesDate",
    "SalesAmount",
    "LandUseDescription",
]

DIM_PARCEL = _struct(
    ("id", L),
    ("parcel_id", S),
    ("tax_map_id", S),
    ("property_address", S),
    ("land_use_type", S),
    ("land_use_subtype", S),
    ("legal_description", S),
    ("municipality", S),
    ("school_district", S),
    ("property_type", S),
    ("last_modified_date", T.TimestampType()),
)

FACT_SALES = _struct(
    ("id", L),
    ("sales_date", T.DateType()),
    ("sales_amount", MONEY),
    ("owner_name", S),
)

# Building attributes: (page label, column, type).  Labels are the site's
# residential tab headings; columns are the warehouse's names.
RESIDENTIAL_ATTRIBUTES = [
    ("Card", "card", S),
    ("Class", "class", S),
    ("Grade", "grade", S),
    ("CDU", "cdu", S),
    ("Style", "style", S),
    ("Acres", "acres", D),
    ("Year Built / Effective Year", "year_built_effective_year", S),
    ("Remodeled Year", "remodeled_year", S),
    ("Base Area", "base_area", S),
    ("Finished Bsmt Area", "finished_bsmt_area", S),
    ("Number of Stories", "number_of_stories", I),
    ("Exterior Wall", "exterior_wall", S),
    ("Basement", "basement", S),
    ("Physical Condition", "physical_condition", S),
    ("Heating", "heating", S),
    ("Heating Fuel Type", "heat_fuel_type", S),
    ("Heating System", "heating_system", S),
    ("Attic Code", "attic_code", S),
    ("Fireplaces: 1 Story/2 Story", "fireplaces", S),
    ("Parking", "parking", S),
    ("Total Rooms", "total_rooms", I),
    ("Full Baths", "full_baths", I),
    ("Half Baths", "half_baths", I),
    ("Total Fixtures", "total_fixtures", I),
    ("Additional Fixtures", "additional_fixtures", I),
    ("Bed Rooms", "bed_rooms", I),
    ("Family Room", "family_room", I),
    ("Living Units", "living_units", I),
]
RESIDENTIAL_COLUMNS = [c for _, c, _ in RESIDENTIAL_ATTRIBUTES]
RESIDENTIAL_COUNTS = [c for _, c, t in RESIDENTIAL_ATTRIBUTES if t == I]

PARCEL_RESIDENTIAL = _struct(("id", L), *[(c, t) for _, c, t in RESIDENTIAL_ATTRIBUTES])

SALES_UPLOAD = _struct(
    ("parcel_id", S),
    ("tax_map_id", S),
    ("owner_name", S),
    ("property_address", S),
    ("sales_date", T.DateType()),
    ("sales_amount", S),
    ("land_use_description", S),
)

SALES_AMOUNT_ERRORS = _struct(*[(f.name, f.dataType) for f in SALES_UPLOAD.fields], ("batch_id", S))

STG_SITE = _struct(
    ("parcel_id", S),
    ("site_location", S),
    ("legal_description", S),
    ("municipality", S),
    ("school_district", S),
    ("property_type", S),
)

STG_SALE_HISTORY = _struct(("parcel_id", S), ("owner", S), ("sale_date", S), ("sale_price", S))

STG_RESIDENTIAL = _struct(("parcel_id", S), *[(c, S) for c in RESIDENTIAL_COLUMNS])

# Rows that a load sets aside, with the reason.
REJECTS = _struct(("batch_id", S), ("source", S), ("parcel_id", S), ("reason", S), ("raw", S))

WAREHOUSE_TABLES = {
    "dim_parcel": DIM_PARCEL,
    "fact_sales": FACT_SALES,
    "parcel_residential": PARCEL_RESIDENTIAL,
    "sales_upload": SALES_UPLOAD,
    "sales_amount_errors": SALES_AMOUNT_ERRORS,
    "stg_site": STG_SITE,
    "stg_sale_history": STG_SALE_HISTORY,
    "stg_residential": STG_RESIDENTIAL,
}
