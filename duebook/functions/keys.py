"""Hash keys derived from column values."""

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, md5

from duebook.model import TEAM_COLUMNS


def team_hash() -> Column:
    """Return a team's natural key: the MD5 of the pipe-delimited seller and four officer names.

    Null names are treated as empty strings, so a row with no names still gets a team key.
    """
    return md5(array_join(array(*TEAM_COLUMNS), "|", null_replacement=""))
