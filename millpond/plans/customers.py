"""Who the customers are: ids that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millpond.functions.text import full_match_unicode, norm_lower
from millpond.operators.components import connected_components
from millpond.operators.relational import join_small
from millpond.plans import orders as O
from millpond.session import cut_lineage, store_result


def customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One person per group of customer ids that share an e-mail or phone, directly or through others."""
    return store_result(spark, lambda: identities(O.raw(spark, data_dir)), "customer_identities")


def identities(rows: DataFrame) -> DataFrame:
    """``customer_identities`` for any table with ``customer_id``, ``email`` and ``phone``.

    Malformed contacts link nobody.  Each contact links its ids to the smallest of them, so a
    contact that many ids share gives as many links as it has ids.
    """
    email, digits = norm_lower("email"), F.regexp_replace(F.regexp_replace("phone", "[^0-9]", ""), "^82", "0")
    contacts = F.array(F.when(full_match_unicode(email, O.EMAIL_PATTERN), email), F.when(digits.rlike(r"^010[0-9]{8}$"), digits))
    known = rows.where("customer_id is not null")
    pairs = cut_lineage(known.select("customer_id", F.explode(contacts).alias("contact")).where("contact is not null").distinct(), "contacts")
    first = pairs.groupBy("contact").agg(F.min("customer_id").alias("low"), F.max("customer_id").alias("_last")) \
        .where("low < _last").drop("_last")
    links = join_small(pairs, first, "contact").where("low < customer_id").select("low", F.col("customer_id").alias("high"))
    people = known.select("customer_id").distinct() \
        .join(connected_components(links).withColumnRenamed("id", "customer_id"), "customer_id", "left") \
        .select("customer_id", F.coalesce("component_id", "customer_id").alias("person_id"))
    people = cut_lineage(people, "people")
    return join_small(people, people.groupBy("person_id").agg(F.count("*").alias("customer_ids")), "person_id") \
        .select("customer_id", "person_id", "customer_ids")
