"""Find the pseudonyms that belong to one customer.

Pseudonyms are hashes of names as they were sent, so 'Ann Lee' and 'ANN  LEE' become two customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlake.functions import pseudonymize
from recordlake.functions.text import lower_letters
from recordlake.operators.graph import connected_components
from recordlake.plans.complaints import DEFAULT_SALT, csv_only
from recordlake.sources.tables import table_path

SPACE = r"\p{IsWhite_Space}+"


def plain_name(col: Column | str) -> Column:
    """A name in lower case, with single spaces and none around it; white space is Unicode's."""
    return F.trim(F.regexp_replace(lower_letters(col), SPACE, " "))


def resolve(drops: DataFrame, salt: str = DEFAULT_SALT) -> DataFrame:
    """(customer_name, customer_id, records): one row per distinct name in the drops.

    Names are one customer's if they are equal as plain names, if they occur with the same complaint
    id, or if a chain of such pairs joins them. The customer's id is the least of their pseudonyms.
    Rows without a name don't count, and ids that are NULL or blank join nothing. Only hashes of
    names are written to the checkpoint folder.
    """
    person = pseudonymize(plain_name("customer_name"), salt, length=64)
    rows = csv_only(drops).where(plain_name("customer_name") != F.lit("")).select("complaint_id", "customer_name")
    names = rows.groupBy("customer_name").agg(F.count("*").alias("records")).withColumn("node", person)
    filed = rows.where(plain_name("complaint_id") != F.lit("")).distinct().select("complaint_id", person.alias("a")).distinct()
    hubs = filed.groupBy("complaint_id").agg(F.min("a").alias("b"), F.max("a").alias("_last")).where("b < _last")
    groups = connected_components(filed.join(hubs, "complaint_id").select("a", "b"))
    named = names.join(groups, "node", "left").select(
        pseudonymize("customer_name", salt).alias("customer_name"), F.coalesce("component", "node").alias("component"), "records"
    )
    customers = named.groupBy("component").agg(F.min("customer_name").alias("customer_id"))
    return named.join(customers, "component").select("customer_name", "customer_id", "records")


def resolve_customers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The customer behind every pseudonym of the landed drops, with the number of records under it."""
    return resolve(spark.read.parquet(table_path(lake_dir, "complaint_drops")))


# Unicode's white space.
_SPACE_SQL = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
RESOLVE_CUSTOMERS_SQL = rf"""WITH RECURSIVE named AS (
  SELECT substr(sha256('lake-salt-01' || customer_name), 1, 12) AS name, trim(regexp_replace(lower(customer_name), '{_SPACE_SQL}', ' ', 'g')) AS plain,
         CASE WHEN NOT regexp_full_match(complaint_id, '({_SPACE_SQL})?') THEN complaint_id END AS id
  FROM complaint_drops WHERE ends_with(drop_file, '.csv') AND NOT regexp_full_match(customer_name, '({_SPACE_SQL})?')),
edges AS (SELECT DISTINCT x.plain AS a, y.plain AS b FROM named x JOIN named y USING (id)),
reached(a, b) AS (SELECT DISTINCT plain, plain FROM named UNION SELECT r.a, e.b FROM reached r JOIN edges e ON r.b = e.a),
customers AS (SELECT a, min(name) AS customer_id FROM reached JOIN (SELECT DISTINCT plain, name FROM named) ON b = plain GROUP BY a)
SELECT name AS customer_name, customer_id, count(*) AS records FROM named JOIN customers ON plain = a GROUP BY ALL"""
