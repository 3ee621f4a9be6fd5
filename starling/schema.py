"""Column names, types and dimension layouts of the sales warehouse.

Raw extracts carry 24 text fields named by a CSV header. Landed rows keep them
as text under "source" names (the header in lower case, spaces as ``_``,
``%`` as ``percent``, ``$`` as ``amount``). Cleansing renames them to "clean"
names (spaces as ``_``, ``%`` as ``Percent``, ``$`` as ``Amount``, case kept)
and gives them types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The 24 header fields of a sales extract, in file order.
SOURCE_HEADERS = (
    "Order No",
    "Order Date",
    "Customer Name",
    "Address",
    "City",
    "State",
    "Customer Type",
    "Account Manager",
    "Order Priority",
    "Product Name",
    "Product Category",
    "Product Container",
    "Ship Mode",
    "Ship Date",
    "Cost Price",
    "Retail Price",
    "Profit Margin",
    "Order Quantity",
    "Sub Total",
    "Discount %",
    "Discount $",
    "Order Total",
    "Shipping Cost",
    "Total",
)


def clean_name(header: str) -> str:
    """Clean column name of a header field: space to ``_``, ``%`` to ``Percent``, ``$`` to ``Amount``."""
    return header.replace(" ", "_").replace("%", "Percent").replace("$", "Amount")


def source_name(header: str) -> str:
    """Name under which landed rows store a header field."""
    return header.lower().replace(" ", "_").replace("%", "percent").replace("$", "amount")


SOURCE_COLUMNS = tuple(source_name(h) for h in SOURCE_HEADERS)
CLEAN_COLUMNS = tuple(clean_name(h) for h in SOURCE_HEADERS)
SOURCE_TO_CLEAN = dict(zip(SOURCE_COLUMNS, CLEAN_COLUMNS))
HEADER_TO_SOURCE = dict(zip(SOURCE_HEADERS, SOURCE_COLUMNS))
SOURCE_TO_HEADER = dict(zip(SOURCE_COLUMNS, SOURCE_HEADERS))

LINEAGE_COLUMNS = ("delivery_id", "line_no")

# Typing rules, by clean name.
MONEY_COLUMNS = (
    "Cost_Price",
    "Retail_Price",
    "Profit_Margin",
    "Sub_Total",
    "Discount_Amount",
    "Order_Total",
    "Shipping_Cost",
    "Total",
)
PERCENT_COLUMNS = ("Discount_Percent",)
INTEGER_COLUMNS = ("Order_Quantity",)
DATE_COLUMNS = ("Order_Date", "Ship_Date")

# Descriptive text columns whose missing values become the placeholder.
DESCRIPTIVE_COLUMNS = (
    "Customer_Name",
    "Address",
    "City",
    "State",
    "Customer_Type",
    "Account_Manager",
    "Order_Priority",
    "Product_Name",
    "Product_Category",
    "Product_Container",
    "Ship_Mode",
)
# Text that, trimmed of spaces and lower-cased, counts as missing (besides the empty string).
NULL_TOKENS = ("na", "n/a", "null", "nan")
UNKNOWN = "Unknown"

# Partition-date sentinel of the Hive layout for null values; never a valid order number.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

DAY_FIRST_FORMAT = "dd-MM-yyyy"
# Far-future end used by the inclusive (closed) validity rule.
CLOSED_RULE_OPEN_END = "2099-12-31"


def _type_of(clean: str) -> T.DataType:
    if clean in MONEY_COLUMNS or clean in PERCENT_COLUMNS:
        return T.DoubleType()
    if clean in INTEGER_COLUMNS:
        return T.IntegerType()
    if clean in DATE_COLUMNS:
        return T.DateType()
    return T.StringType()


SOURCE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_COLUMNS])
CLEAN_SCHEMA = T.StructType([T.StructField(c, _type_of(c)) for c in CLEAN_COLUMNS])
BRONZE_SCHEMA = T.StructType(SOURCE_SCHEMA.fields + [T.StructField("Partition_Date", T.DateType())])

FACT_COLUMNS = (
    "Order_No",
    "Customer_Key",
    "Product_Key",
    "Account_Manager",
    "Date_Key",
    "Ship_Date",
    "Order_Priority",
    "Ship_Mode",
    "Cost_Price",
    "Retail_Price",
    "Profit_Margin",
    "Order_Quantity",
    "Sub_Total",
    "Discount_Percent",
    "Discount_Amount",
    "Order_Total",
    "Shipping_Cost",
    "Total",
    "Partition_Date",
)


def _fact_type(c: str) -> T.DataType:
    if c in ("Date_Key", "Partition_Date"):
        return T.DateType()
    if c in ("Customer_Key", "Product_Key"):
        return T.StringType()
    return _type_of(c)


FACT_SCHEMA = T.StructType([T.StructField(c, _fact_type(c)) for c in FACT_COLUMNS])

DATE_DIM_SCHEMA = T.StructType(
    [
        T.StructField("Date_Key", T.DateType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Day", T.IntegerType()),
        T.StructField("Quarter", T.IntegerType()),
        T.StructField("Day_Of_Week", T.StringType()),
        T.StructField("Month_Name", T.StringType()),
    ]
)


@dataclass(frozen=True)
class DimensionSpec:
    """Layout of a Type 2 dimension: business name, hashed key and tracked attributes."""

    label: str
    name: str
    key: str
    tracked: tuple[str, ...]
    date: str = "Order_Date"

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, self.name, *self.tracked, "Valid_From", "Valid_Until")

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField(c, T.StringType()) for c in (self.key, self.name, *self.tracked)]
        fields += [T.StructField("Valid_From", T.DateType()), T.StructField("Valid_Until", T.DateType())]
        return T.StructType(fields)


CUSTOMER = DimensionSpec(
    label="customer",
    name="Customer_Name",
    key="Customer_Key",
    tracked=("Address", "City", "State", "Customer_Type"),
)
PRODUCT = DimensionSpec(
    label="product",
    name="Product_Name",
    key="Product_Key",
    tracked=("Product_Category", "Product_Container"),
)
