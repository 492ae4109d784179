"""Identity resolution across emails and accounts, so that commits without an account can be attributed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.functions.people import normalize_email
from forgelens.operators.graphs import connected_components
from forgelens.operators.joins import join_skewed
from forgelens.sources.scratch import materialize
from forgelens.sources.tables import read_commits


def resolve_identities(raw_commits: DataFrame) -> DataFrame:
    """Map each email to a person, keyed by their minimum email, with their email, account and commit counts.

    A record with both an email and an account forms an edge, and each connected component is one person.
    Names and logins are not used for matching, since they are neither unique nor stable.
    """
    email = normalize_email(F.col("commit.author.email")).alias("email")
    records = raw_commits.select(
        email, F.col("author.id").alias("account"), "sha"
    ).dropna(subset=["email"])
    edges = materialize(records.select("email", "account").distinct(), "links")
    identities = materialize(
        connected_components(edges.toDF("node", "member")).toDF("email", "person_key"),
        "people",
    )

    def count_per_person(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        return (
            join_skewed(df, identities, ["email"])
            .groupBy("person_key")
            .agg(F.count_distinct(input_col).alias(output_col))
        )

    totals = (
        identities.groupBy("person_key")
        .agg(F.count("*").alias("email_count"))
        .join(count_per_person(edges, "account", "account_count"), "person_key")
        .join(
            count_per_person(records.drop("account").distinct(), "sha", "commit_count"),
            "person_key",
        )
    )
    return join_skewed(identities, totals, ["person_key"])


def query_resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email-to-person mapping with each person's commit count."""
    return resolve_identities(read_commits(spark, data_dir))
