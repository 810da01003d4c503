"""Explicit schemas of the migration tables and a reader that applies them.

Reading with a declared schema avoids footer-based inference on every file at
scale, fixes decimal and timestamp types, and lets Catalyst prune columns and
push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _B = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType()
_TS, _D = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "dict_columns": _schema(
        ("dd_id", _L), ("VersionNumber", _I), ("SourceEnvironment", _S), ("FileSource", _S),
        ("RecordType", _S), ("RecordTypeTranslated", _S), ("MfdSchemaName", _S), ("TableName", _S),
        ("ColumnName", _S), ("LegacyTableName", _S), ("LegacyColumnName", _S),
        ("SequenceNumber", _I), ("SqlType", _S), ("ColumnLength", _I), ("DecimalPlaces", _I),
        ("MfdEasyDataType", _S), ("LegacyEasyDataType", _S), ("TranslationRule", _S),
        ("IsCurrent", _I), ("OccurenceFlag", _I), ("IsBase64", _I), ("IsMemoryOptimized", _I),
        ("HasHistoryGroup", _S), ("IsHistoryTable", _S)),
    "conversion_rules": _schema(
        ("ConversionRule", _S), ("FunctionName", _S), ("RuleDescription", _S), ("IsActive", _B)),
    "dict_tables": _schema(("Id", _L), ("TableName", _S)),
    "dict_rectypes": _schema(("DataDictionaryTableId", _L), ("RecTypeColumnName", _S)),
    "type_overrides": _schema(("Filesource", _S), ("ColumnName", _S), ("Datatype", _S)),
    "catalog_columns": _schema(
        ("object_id", _L), ("schema_name", _S), ("table_name", _S), ("temporal_type_desc", _S),
        ("column_id", _I), ("column_name", _S), ("data_type", _S), ("precision", _I),
        ("max_length", _I), ("scale", _I), ("column_default", _S), ("is_nullable", _S)),
    "customer_categories": _schema(
        ("CustomerCategoryID", _L), ("CustomerCategoryName", _S), ("ValidFrom", _TS)),
    "cities": _schema(
        ("CityID", _L), ("CityName", _S), ("StateProvinceCode", _S), ("Location", T.BinaryType()),
        ("LatestRecordedPopulation", _L)),
    "trade_customers": _schema(
        ("CustomerID", _L), ("CustomerName", _S), ("BillToCustomerID", _L),
        ("CustomerCategoryID", _L), ("BuyingGroupID", _L), ("PrimaryContactPersonID", _L),
        ("DeliveryCityID", _L), ("PostalCityID", _L), ("CreditLimit", T.DecimalType(18, 2)),
        ("AccountOpenedDate", _D), ("StandardDiscountPercentage", T.DecimalType(18, 3)),
        ("IsOnCreditHold", _B), ("PaymentDays", _I), ("PhoneNumber", _S), ("WebsiteURL", _S),
        ("ValidFrom", _TS)),
    "trade_orders": _schema(
        ("OrderID", _L), ("CustomerID", _L), ("SalespersonPersonID", _L), ("PickedByPersonID", _L),
        ("BackorderOrderID", _L), ("OrderDate", _D), ("CustomerPurchaseOrderNumber", _S),
        ("IsUndersupplyBackordered", _B), ("Comments", _S), ("PickingCompletedWhen", _TS),
        ("LastEditedBy", _L), ("LastEditedWhen", _TS)),
    "trade_order_lines": _schema(
        ("OrderLineID", _L), ("OrderID", _L), ("StockItemID", _L), ("Description", _S),
        ("PackageTypeID", _L), ("Quantity", _I), ("UnitPrice", T.DecimalType(18, 2)),
        ("TaxRate", T.DecimalType(18, 3)), ("PickedQuantity", _I), ("PickingCompletedWhen", _TS),
        ("LastEditedBy", _L), ("LastEditedWhen", _TS)),
    "legacy_records": _schema(
        ("RECORD_KEY", T.DecimalType(30, 0)), ("FileSource", _S), ("DTS_DTTMSP", _I),
        ("RECTYPE", _S), ("ACCT_NAME", _S), ("AMT_0", T.DecimalType(18, 2)), ("STATUS_CD", _S),
        ("DATE", _S), ("MEMO_TXT", _S), ("BLOB_B64", _S),
        ("OCC_QTY", T.ArrayType(_I)), ("OCC_PRICE", T.ArrayType(T.DecimalType(18, 2))),
        ("OCC_ITEM", T.ArrayType(_S)), ("SOURCEDELETED", _B), ("Create_TS", _TS),
        ("Modify_TS", _TS), ("Modify_ID", _S)),
    "staging_columns": _schema(
        ("FileSource", _S), ("RecordType", _S), ("ColumnName", _S), ("DataType", _S), ("Length", _I),
        ("Precision", _I), ("Scale", _I), ("DefaultValue", _S), ("IsNullable", _S)),
    "product_categories": _schema(("ProductCategoryID", _L), ("Name", _S), ("ModifiedDate", _TS)),
    "product_subcategories": _schema(
        ("ProductSubcategoryID", _L), ("ProductCategoryID", _L), ("Name", _S), ("ModifiedDate", _TS)),
    "products": _schema(
        ("ProductID", _L), ("ProductSubcategoryID", _L), ("Name", _S), ("ProductNumber", _S), ("Color", _S),
        ("StandardCost", T.DecimalType(19, 4)), ("ListPrice", T.DecimalType(19, 4)), ("SellStartDate", _TS),
        ("SellEndDate", _TS)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).dict_columns``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
