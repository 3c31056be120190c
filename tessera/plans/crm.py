"""CRM contacts: clean a raw client export into a keyed client table.

The raw export has eight text columns. Cleaning capitalises first names,
fills blank names and e-mails with placeholders, recodes gender spellings,
parses the salary, splits the address into city and state, parses dates in
either of two formats, and then removes identical rows. Only after that is
the id checked as a key: two different cleaned rows with one id are a key
violation, reported rather than silently merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_any_date, parse_day_month_year
from tessera.functions.numbers import clean_money, parse_integer, parse_unsigned
from tessera.functions.text import capitalize_first, fill_missing, recode, split_city_state
from tessera.operators.aggregates import distinct_rows, duplicate_keys
from tessera.operators.filters import filter_like
from tessera.operators.quality import check_primary_keys
from tessera.sources.readers import read_raw
from tessera.sources.schemas import CONTACTS
from tessera.sources.sinks import TableStore, replace_table

# Gender spellings seen in the export, compared lower-cased; anything else is 'Unknown'.
GENDER_CODES = {
    "Male": ("male", "m"),
    "Female": ("female", "fem", "f"),
}

CLEAN_CLIENT_COLUMNS = ["id", "first_name", "last_name", "gender", "email", "salary",
                        "city", "state", "join_date"]


def clean_clients(raw: DataFrame) -> DataFrame:
    """Eight raw text columns -> nine typed ones; identical cleaned rows collapse.

    ``salary`` drops only '$' (a thousands comma makes it unparsable, so
    NULL); ``join_date`` reads 'YYYY-MM-DD' or 'd.M.yyyy'; an unparsable
    value becomes NULL.
    """
    city, state = split_city_state("full_address")
    typed = raw.select(
        parse_integer("id").try_cast("int").alias("id"),
        fill_missing(capitalize_first("first_name"), "Unknown").alias("first_name"),
        fill_missing(capitalize_first("last_name"), "Unknown").alias("last_name"),
        recode("gender", GENDER_CODES, "Unknown").alias("gender"),
        fill_missing("email", "No Email").alias("email"),
        clean_money("salary", 10, 2, strip="$").alias("salary"),
        F.nullif(city, F.lit("")).alias("city"),
        F.nullif(state, F.lit("")).alias("state"),
        parse_any_date("join_date").alias("join_date"),
    )
    return distinct_rows(typed)


def client_key_violations(clients_clean: DataFrame) -> DataFrame:
    """Rows of the clean clients whose id is NULL or repeats (one summary row)."""
    return check_primary_keys(clients_clean.sparkSession, {"clients_cleaned": clients_clean},
                              {"clients_cleaned": ["id"]})


def client_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Raw ids seen more than once, with their counts."""
    return duplicate_keys(raw, ["id"], count_name="n")


def contactable_clients(clients_clean: DataFrame) -> DataFrame:
    """Clients whose e-mail contains '@', newest join date first."""
    return filter_like(clients_clean, "email", "%@%").orderBy(F.col("join_date").desc_nulls_last(),
                                                              F.col("id").asc())


def run_clean_clients(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleans the raw client export, stores it and its key audit, returns the stored rows."""
    store = TableStore(spark)
    clean = replace_table(store, "clients_cleaned", clean_clients(read_raw(spark, raw_dir, "crm_contacts")))
    replace_table(store, "clients_key_audit", client_key_violations(clean))
    return clean


def run_contactable_clients(spark: SparkSession, raw_dir: str) -> DataFrame:
    return contactable_clients(clean_clients(read_raw(spark, raw_dir, "crm_contacts")))


def run_client_duplicate_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return client_duplicate_ids(read_raw(spark, raw_dir, "crm_contacts"))


# --------------------------------------------------------------------------
# The whole contact run, from a raw folder to the contact list
# --------------------------------------------------------------------------

def clean_contacts(raw: DataFrame) -> DataFrame:
    """Typed contacts, with rows that are equal after cleaning kept once.

    Unlike :func:`clean_clients`, blanks stay blank except in ``last_name``,
    ``gender`` and ``email``, salaries may have thousands commas, and only
    'd.M.yyyy' is a date. An id that isn't a number is NULL, with its text in
    ``rejected_id``.
    """
    city, state = split_city_state("full_address")
    number = parse_unsigned("id", trim=False)
    return distinct_rows(raw.select(
        number.alias("id"), capitalize_first("first_name").alias("first_name"),
        fill_missing("last_name", "Unknown").alias("last_name"),
        recode("gender", GENDER_CODES, "Unknown").alias("gender"),
        fill_missing("email", "No Email").alias("email"), clean_money("salary").alias("salary"),
        city.alias("city"), state.alias("state"), parse_day_month_year("join_date", trim=False).alias("join_date"),
        F.when(number.isNull(), F.col("id")).alias("rejected_id")))


def split_by_unique_id(contacts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The contacts that alone hold their id, and all others: those whose ids have
    contradicting rows, and those without a valid id."""
    per_id = contacts.groupBy("id").agg(
        F.count(F.lit(1)).alias("held"), F.any_value(F.struct(*CLEAN_CLIENT_COLUMNS[1:])).alias("only"))
    unique = per_id.filter(F.col("id").isNotNull() & (F.col("held") == 1)).select("id", "only.*")
    return unique, contacts.join(unique.select("id"), "id", "left_anti")


def run_crm_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cleans the raw contacts and stores the clients under their unique ids.

    Also stored: ``contact_duplicate_ids`` (raw ids seen more than once),
    ``contacts_set_aside`` (contradicting rows and invalid ids) and
    ``contact_list`` (clients that can be mailed, newest first). Each run
    replaces these tables, so a rerun doubles no client.
    """
    store = TableStore(spark)
    raw = read_raw(spark, raw_dir, "crm_contacts")
    replace_table(store, "contact_duplicate_ids", client_duplicate_ids(raw))
    unique, aside = split_by_unique_id(replace_table(store, "contacts_cleaned", clean_contacts(raw)))
    replace_table(store, "contacts_set_aside", aside)
    clients = replace_table(store, "contacts", unique.to(CONTACTS))
    replace_table(store, "contact_list", contactable_clients(clients))
    return clients
