"""From raw monthly movement rows to the clean labour fact and its dimensions.

Cleaning is a chain of narrow projections and one filter: it fuses into the
scan stage and never shuffles, whatever the volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.functions.rules import band_upper_bounds, first_substring_match
from starmetrics.operators.shaping import drop_missing_keys, parse_number
from starmetrics.sources.tables import read_table

MONEY = "decimal(19,4)"
HIRE, SEPARATION = 1, 2

# Schooling groups by case-sensitive substring, first match wins.
EDUCATION_RULES = [
    (["Analfabeto", "Fundamental Incompleto"], "below_primary"),
    (["Fundamental Completo"], "primary"),
    (["Médio"], "secondary"),
    (["Superior Incompleto"], "some_tertiary"),
    (["Superior Completo"], "tertiary"),
    (["Mestrado", "Doutorado"], "postgraduate"),
]

# Monthly minimum wage the salary bands are multiples of.
MINIMUM_WAGE = 1412
# Salary bands by inclusive upper bound: 1, 2, 4 and 10 minimum wages.
SALARY_BANDS = [
    (MINIMUM_WAGE, "up_to_1"),
    (2 * MINIMUM_WAGE, "1_to_2"),
    (4 * MINIMUM_WAGE, "2_to_4"),
    (10 * MINIMUM_WAGE, "4_to_10"),
]

CLEAN_COLUMNS = [
    "region",
    "state",
    "city",
    "sector",
    "subclass",
    "salary",
    "education",
    "movement_type",
    "year",
    "month",
    "period_date",
    "movement_kind",
    "education_group",
    "salary_band",
]


def parse_ptbr_money(text: Column) -> Column:
    """``1.412,50`` or ``1412,50`` to decimal; empty or non-numeric text to NULL."""
    return parse_number(text, "pt-BR").try_cast(MONEY)


def _digits_to_int(text: Column) -> Column:
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))


def education_group(education: Column) -> Column:
    """Schooling group by case-sensitive substrings; NULL or unmatched text is unknown."""
    return first_substring_match(education, EDUCATION_RULES, "unknown")


def salary_band(salary: Column) -> Column:
    """Salary band in minimum wages (inclusive upper bounds); NULL or non-positive is unknown."""
    return F.when(salary.isNull() | (salary <= 0), F.lit("unknown")).otherwise(
        band_upper_bounds(salary, SALARY_BANDS, "above_10")
    )


def movement_kind(movement_type: Column) -> Column:
    """hire, separation or other."""
    return (
        F.when(movement_type == HIRE, F.lit("hire"))
        .when(movement_type == SEPARATION, F.lit("separation"))
        .otherwise(F.lit("other"))
    )


def period_parts(period: Column) -> tuple[Column, Column]:
    """Year and month of a ``yyyyMM`` text, NULL where they are not digits."""
    return _digits_to_int(F.substring(period, 1, 4)), _digits_to_int(F.substring(period, -2, 2))


def first_of_month(year: Column, month: Column) -> Column:
    """First day of a month; NULL if there is no such month."""
    return F.when(year.isNotNull() & month.between(1, 12), F.make_date(year, month, F.lit(1)))


def derived_columns() -> dict[str, Column]:
    """The columns of the clean fact that follow from its other columns."""
    return {
        "period_date": first_of_month(F.col("year"), F.col("month")),
        "movement_kind": movement_kind(F.col("movement_type")),
        "education_group": education_group(F.col("education")),
        "salary_band": salary_band(F.col("salary")),
    }


def clean_movements(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The clean labour fact: typed salary, period parts and derived groups.

    Drops rows whose period is NULL or empty or whose movement type is NULL;
    text is never trimmed or case-folded. ``keep`` passes extra raw columns
    through (first), such as the delivery month of an incremental load.
    """
    r = drop_missing_keys(raw, ["period", "movement_type"])
    year, month = period_parts(F.col("period"))
    r = r.select(
        *keep,
        "region",
        "state",
        "city",
        "sector",
        "subclass",
        parse_ptbr_money(F.col("salary")).alias("salary"),
        "education",
        "movement_type",
        year.alias("year"),
        month.alias("month"),
    )
    return r.withColumns(derived_columns()).select(*keep, *CLEAN_COLUMNS)


def movements_star(clean: DataFrame, sectors: DataFrame) -> DataFrame:
    """Clean movements with sector name, macro sector and calendar labels."""
    s = sectors.select("sector", "sector_name", "macro_sector")
    j = clean.join(s, clean["sector"] == s["sector"], "left").select(clean["*"], s["sector_name"], s["macro_sector"])
    pd = F.col("period_date")
    return j.select(
        *CLEAN_COLUMNS,
        "sector_name",
        "macro_sector",
        F.date_format(pd, "yyyy-MM").alias("year_month"),
        F.when(pd.isNotNull(), F.concat(F.lit("T"), F.quarter(pd).cast("string"))).alias("quarter_label"),
    )


def location_dim(clean: DataFrame) -> DataFrame:
    """Distinct (region, state, city), NULL parts included, compared exactly."""
    return clean.select("region", "state", "city").distinct()


def education_dim(clean: DataFrame) -> DataFrame:
    """Distinct raw schooling texts with their group."""
    return clean.select("education", "education_group").distinct()


def movement_summary(clean: DataFrame) -> DataFrame:
    """Per state, sector and month: hires, separations, pay, rows, net, turnover.

    This is the load-time summary: counts are 0 (not NULL) when empty, mean
    pay includes zero salaries, and turnover is rounded half to even.
    """
    t = F.col("movement_type")
    keys = ["state", "sector", "period_date", "year", "month"]
    agg = clean.groupBy(*keys).agg(
        F.count_if(t == HIRE).alias("hires"),
        F.count_if(t == SEPARATION).alias("separations"),
        F.avg("salary").cast("double").alias("mean_salary"),
        F.count(F.lit(1)).alias("row_count"),
    )
    flows = F.col("hires") + F.col("separations")
    turnover = F.bround(F.try_divide(F.col("separations") * 100.0, flows / 2.0), 2)
    return agg.select(
        *keys,
        "hires",
        "separations",
        "mean_salary",
        "row_count",
        (F.col("hires") - F.col("separations")).alias("net_jobs"),
        F.when(flows > 0, turnover).alias("turnover"),
    )


# Jobs over a data folder --------------------------------------------------


def clean_movements_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean labour fact computed from the raw movements of ``data_dir``."""
    return clean_movements(read_table(spark, data_dir, "movements"))


def movements_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``movements_star`` over the raw tables of ``data_dir``."""
    return movements_star(clean_movements_from(spark, data_dir), read_table(spark, data_dir, "sectors"))


def location_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``location_dim`` over the raw tables of ``data_dir``."""
    return location_dim(clean_movements_from(spark, data_dir))


def education_dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``education_dim`` over the raw tables of ``data_dir``."""
    return education_dim(clean_movements_from(spark, data_dir))


def movement_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``movement_summary`` over the raw tables of ``data_dir``."""
    return movement_summary(clean_movements_from(spark, data_dir))
