"""The layout of the raw zone: ``org=O/extract_date=D/source=S[/repo=R]/page=NNN.json``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgelens.schemas import COMMITS, CONTRIBUTORS, REPOS

_PAGE_PATH = r"^org=([^/]+)/extract_date=(\d{4}-\d\d-\d\d)/source=([^/]+)(?:/repo=([^/]+))?/page=(\d+)\.json\z"

# Number of leading path segments that identify a snapshot and a repository, respectively.
SNAPSHOT_FOLDER_DEPTH, REPO_FOLDER_DEPTH = 2, 4


def parse_path_keys(path: Column) -> dict[str, Column]:
    """Parse the keys in a page path without unescaping them. ``extract_date`` is null for non-page files."""

    def extract_group(group: int) -> Column:
        return F.regexp_extract(path, _PAGE_PATH, group)

    return {
        "org": extract_group(1),
        "extract_date": extract_group(2).try_cast("date"),
        "source": extract_group(3),
        "repo_name": F.nullif(extract_group(4), F.lit("")),
        "page": extract_group(5).try_cast("int"),
    }


def is_valid_page_location(source: Column, repo_name: Column) -> Column:
    """Check that the source is known and a ``repo=`` partition is present if and only if the source requires one."""
    return F.when(repo_name.isNull(), source == REPOS).otherwise(
        source.isin(COMMITS, CONTRIBUTORS)
    )


def page_file_name(page: Column) -> Column:
    """Format a page number as a file name, such as ``page=007.json`` or ``page=1000.json``."""
    return F.format_string("page=%03d.json", page)


def is_first_page(path: Column) -> Column:
    """Whether a file is the ``page=001.json`` of its folder."""
    return F.substring_index(path, "/", -1) == page_file_name(F.lit(1))


def parent_folder(path: Column) -> Column:
    """Return the parent directory of a path."""
    return F.regexp_replace(path, r"/?[^/]*\z", "")


def org_folder(org: Column) -> Column:
    """Return the partition directory containing all snapshots of an organisation."""
    return F.concat(F.lit("org="), escape_name(org))


def snapshot_folder(org: Column, extract_date: Column) -> Column:
    """Return the partition directory of a snapshot."""
    return F.concat(
        org_folder(org), F.lit("/extract_date="), extract_date.cast("string")
    )


def source_folder(org: Column, extract_date: Column, source: Column) -> Column:
    """Return the partition directory of a source within a snapshot."""
    return F.concat(snapshot_folder(org, extract_date), F.lit("/source="), source)


def page_path(
    org: Column, extract_date: Column, source: Column, repo_name: Column, page: Column
) -> Column:
    """Build the path of a page, omitting the ``repo=`` partition if ``repo_name`` is null."""
    repo_folder = F.concat(F.lit("repo="), escape_name(repo_name))
    return F.concat_ws(
        "/", source_folder(org, extract_date, source), repo_folder, page_file_name(page)
    )


def escape_name(name: Column) -> Column:
    """Escape a name as a single path segment to prevent path traversal. An empty name is encoded as ``%``."""
    escaped = F.replace(
        F.replace(name, F.lit("%"), F.lit("%25")), F.lit("/"), F.lit("%2F")
    )
    return F.when(name == "", "%").otherwise(escaped)


def unescape_name(escaped: Column) -> Column:
    """Decode a name escaped by :func:`escape_name`."""
    name = F.replace(
        F.replace(escaped, F.lit("%2F"), F.lit("/")), F.lit("%25"), F.lit("%")
    )
    return F.when(escaped == "%", "").otherwise(name)
