"""Ad hoc Spark SQL queries."""

import re

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import DIM_DATE
from tillhouse.sources.tables import Source, open_tables


def run_sql(spark: SparkSession, source: Source, query: str) -> DataFrame:
    """Register the referenced ``source`` tables as temporary views of the same name and run the query."""
    tables = open_tables(spark, source)
    for token in set(re.findall(r"\w+", query.lower())):
        if token in tables or token == DIM_DATE.name:
            tables[token].createOrReplaceTempView(token)
    return spark.sql(query)
