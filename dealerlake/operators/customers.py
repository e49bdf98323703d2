"""Customers recorded under several tax ids, found by the phones and e-mail
addresses that their sales share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The tax id that stands for sales to the public, not for a customer.
PUBLIC_RFC = "XAXX010101000"
PHONE_DIGITS = 7


def _written(df: DataFrame, path: str) -> DataFrame:
    """Write and read back: a lost executor then repeats one round at most."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def customer_contacts(*sales: DataFrame) -> DataFrame:
    """(Client, RFC, contact) of all customers, once each.  A contact is an e-mail
    address or the digits of a phone; customers also have one NULL contact."""
    rows = reduce(DataFrame.unionAll, [t.select("Client", "RFC", "Email", "Telefono") for t in sales])
    rows = rows.where((F.col("RFC") != "") & (F.col("RFC") != PUBLIC_RFC)).distinct()
    digits = F.regexp_replace("Telefono", "[^0-9]", "")
    contacts = F.array(F.lit(None).cast("string"), F.when(F.col("Email").contains("@"), F.col("Email")),
                       F.when(F.length(digits) >= PHONE_DIGITS, digits))
    return rows.select("Client", "RFC", F.explode(contacts).alias("contact")).distinct()


def customer_groups(spark: SparkSession, contacts: DataFrame, folder: str) -> DataFrame:
    """Client, RFC, group_rfc (the least tax id of the customer's group) and members.

    Customers of one client that share a contact are in one group, directly or
    through others.  In each round every customer takes the least tax id found
    among those it shares a contact with, after following its present one a step
    further, so long chains shorten fast.  Rounds end when no customer changes.
    Minima are combined within tasks first, so a contact of very many customers
    sends one row a task.  ``folder`` is a new one for the rounds' tables.
    """
    customer, contact = ["Client", "RFC"], ["Client", "contact"]
    contacts = _written(contacts, f"{folder}/contacts")
    shared = contacts.where("contact is not null").groupBy(*contact).count().where("count > 1").drop("count")
    links = _written(contacts.join(shared, contact).select(*customer, "contact"), f"{folder}/links")
    groups = contacts.where("contact is null").select(*customer, F.col("RFC").alias("group_rfc"), F.lit(True).alias("changed"))
    groups = _written(groups, f"{folder}/round-0")
    number = 0
    while groups.where("changed").limit(1).count():
        number += 1
        further = groups.select("Client", F.col("RFC").alias("group_rfc"), F.col("group_rfc").alias("next"))
        ahead = groups.join(further, ["Client", "group_rfc"])
        least = links.join(ahead, customer).groupBy(*contact).agg(F.min("next").alias("least"))
        least = links.join(least, contact).groupBy(*customer).agg(F.min("least").alias("least"))
        found = F.least("next", "least")  # skips NULL, the least of customers without links
        groups = _written(ahead.join(least, customer, "left").select(
            *customer, found.alias("group_rfc"), (found != F.col("group_rfc")).alias("changed")), f"{folder}/round-{number}")
    sizes = groups.groupBy("Client", "group_rfc").agg(F.count("*").alias("members"))
    return groups.join(sizes, ["Client", "group_rfc"]).select(*customer, "group_rfc", "members")
