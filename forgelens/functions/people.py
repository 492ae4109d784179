"""Identity helpers for bots, anonymous contributors and email addresses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# API markers for automated accounts and contributors without an account.
BOT_SUFFIX = "[bot]"
ANONYMOUS_TYPE = "Anonymous"


def is_bot(login: Column) -> Column:
    """Check whether a login belongs to a bot account. Returns null for a null login."""
    return login.endswith(BOT_SUFFIX)


def is_person(login: Column) -> Column:
    """Check whether a login is non-null and not a bot."""
    return login.isNotNull() & ~is_bot(login)


def has_anonymous_type(contributor_type: Column) -> Column:
    """Check whether the API contributor type is anonymous. Never returns null."""
    return contributor_type.eqNullSafe(ANONYMOUS_TYPE)


def contributor_key(login: Column, name: Column, contributions: Column) -> Column:
    """Build the key identifying a contributor within one list: the login, or else the name and contribution count."""
    return F.coalesce(
        login,
        F.concat_ws(
            ":",
            F.lit("anonymous"),
            F.ifnull(name, F.lit("unknown")),
            _null_to_empty(contributions),
        ),
    )


def normalize_email(address: Column) -> Column:
    """Trim and lowercase an email address, returning null if it is blank."""
    return F.nullif(F.lower(F.trim(address)), F.lit(""))


def _null_to_empty(count: Column) -> Column:
    """Cast a count to string, with null as empty, so the keys for ``("a:1", null)`` and ``("a", 1)`` do not collide."""
    return F.ifnull(count.cast("string"), F.lit(""))
