"""Entity collections: the newest complaint per distinct entity of a batch.

A collection row holds the complaint id, the entity fields, the received
date, the ingestion time and ``year``/``month`` of ingestion (UTC), which are
the partition folders. Entities are unique within one batch only: a later
batch excludes complaint ids already stored, not entities, so an entity may
recur across batches.

The newest-per-entity choice is a map-side combined aggregate, which matters
here: products, channels and one very active customer are hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordlake.functions import desc_time, year_month
from recordlake.operators.records import keep_first

# Entity fields of each collection, by collection name.
ENTITY_FIELDS: dict[str, list[str]] = {
    "users": ["customer_name"],
    "products": ["product"],
    "sub_products": ["sub_product"],
    "addresses": ["zip_code", "state"],
    "channels": ["via"],
}
PARTITION_COLUMNS = ["year", "month"]


def collection_schema(fields: list[str]) -> str:
    """DDL schema of a collection, used to read it even when it is missing or empty."""
    cols = ["complaint_id string"] + [f"{f} string" for f in fields]
    cols += ["date_received date", "ingested_at timestamp", "year int", "month int"]
    return ", ".join(cols)


def extract_entities(
    refined: DataFrame,
    fields: list[str],
    existing: DataFrame | None = None,
    id_col: str = "complaint_id",
    exclude_on: list[str] | None = None,
) -> DataFrame:
    """Newest complaint per distinct value of ``fields``, minus rows already stored.

    NULL forms its own entity value (a NULL-safe grouping). The newest row has
    the greatest ``ingested_at``; ties go to the least complaint id. Rows whose
    ``exclude_on`` values (default: the complaint id) occur in ``existing``
    are dropped; with entity fields as ``exclude_on`` the match is NULL-safe.
    """
    cols = [id_col, *fields, "date_received", "ingested_at"]
    newest = keep_first(refined.select(*cols), fields, desc_time("ingested_at"), [id_col])
    out = newest.select(*cols, *year_month("ingested_at"))
    if existing is None:
        return out
    keys = exclude_on or [id_col]
    cond = None
    for k in keys:
        part = out[k].eqNullSafe(existing[k])
        cond = part if cond is None else cond & part
    return out.join(existing.select(*keys), cond, "left_anti")
