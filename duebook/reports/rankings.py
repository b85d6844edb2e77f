"""Rankings of distributors, sellers and officers.

Fact rows are aggregated by surrogate key before names are joined from the dimension. This avoids
join skew: a distributor with a large share of the rows is reduced to a single row first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, isnotnull

from duebook.model import CONTRACT, DISTRIBUTOR, TEAM, TEAM_COLUMNS, Dimension
from duebook.operators.groups import top_per_group, with_rank_by_count
from duebook.operators.star import Star
from duebook.reports.portfolio import arrears_measures

_RANKED_ROLES = ("vendedor", "oficial_credito_solicitud", "oficial_credito_contrato")


def rank_distributors_by_row_count(star: Star) -> DataFrame:
    """Rank all distributors by their row count in the contract detail."""
    return _rank_by_row_count(star, DISTRIBUTOR, ("distribuidor",), "inner")


def rank_teams_by_row_count(star: Star) -> DataFrame:
    """Rank combinations of seller, application officer and contract officer by row count."""
    return _rank_by_row_count(star, TEAM, _RANKED_ROLES, "left")


def get_top_overdue_distributors(star: Star, limit: int = 10) -> DataFrame:
    """Return each company's top distributors by overdue amount in its latest snapshot."""
    totals_by_key = (
        star.current()
        .rows()
        .groupBy("empresa", DISTRIBUTOR.key)
        .agg(*_ranking_measures())
    )
    joined = totals_by_key.join(star.tables.read(DISTRIBUTOR), DISTRIBUTOR.key)
    return _get_top_overdue(joined, "empresa", "distribuidor", limit)


def get_top_overdue_officers(star: Star, limit: int = 10) -> DataFrame:
    """Return the top people in each team role by overdue amount in the current portfolio."""
    totals_by_key = star.current().rows().groupBy(TEAM.key).agg(*_ranking_measures())
    roles = totals_by_key.join(star.tables.read(TEAM), TEAM.key).unpivot(
        ["contratos", "en_mora", "total_mora"], list(TEAM_COLUMNS), "rol", "persona"
    )
    return _get_top_overdue(roles.where(isnotnull("persona")), "rol", "persona", limit)


def _ranking_measures() -> list[Column]:
    return [count("*").alias("contratos"), *arrears_measures()]


def _rank_by_row_count(
    star: Star, dimension: Dimension, name_columns: Sequence[str], join_type: str
) -> DataFrame:
    counts_by_key = star.rows({CONTRACT: ()}).groupBy(dimension.key).count()
    joined = counts_by_key.join(star.tables.read(dimension), dimension.key, join_type)
    counts = joined.groupBy(*name_columns).agg(F.sum("count").alias("contratos"))
    return with_rank_by_count(counts, "contratos", "puesto")


def _get_top_overdue(
    subtotals: DataFrame, group_column: str, name_column: str, limit: int
) -> DataFrame:
    measures = ("contratos", "en_mora", "total_mora")
    totals = subtotals.groupBy(group_column, name_column).agg(
        *(F.sum(column).alias(column) for column in measures)
    )
    sort_order = [desc("total_mora"), asc(name_column)]
    top_rows = top_per_group(
        totals.where("en_mora > 0"), group_column, sort_order, limit
    )
    return top_rows.select(group_column, name_column, "puesto", *measures)
