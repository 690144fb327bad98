"""Reference SQL for the census queries, in DuckDB's dialect, over the view ``census``.

The recoding and questions are restated in plain SQL, independently of the
DataFrame code; the test suite checks that both give the same rows.
"""

from __future__ import annotations

CENSUS_WITH = """
WITH census_clean AS (
  SELECT age, CASE WHEN contains(workclass, '?') THEN 'Unknown' ELSE workclass END AS workclass,
    fnlwgt, education, education_num, marital_status,
    CASE WHEN contains(occupation, '?') THEN 'Unknown' ELSE occupation END AS occupation,
    relationship, race, sex, capital_gain, capital_loss, hours_per_week,
    CASE WHEN contains(native_country, '?') THEN 'Unknown' ELSE native_country END AS native_country,
    income,
    CASE WHEN starts_with(marital_status, 'Married') THEN 'married' ELSE 'no-married' END AS married_status,
    CASE WHEN contains(race, 'White') THEN 'white' ELSE 'no-white' END AS white_ratio
  FROM census
)
"""

CENSUS_CLEAN = CENSUS_WITH + "SELECT * FROM census_clean"


def _commonest(group: str, values: list[str], where: str = "", with_count: bool = True) -> str:
    vals = ", ".join(values)
    order = ", ".join(f"{v} ASC NULLS LAST" for v in values)
    count = ", n AS count" if with_count else ""
    return CENSUS_WITH + f"""
, counted AS (SELECT {group}, {vals}, count(*) AS n FROM census_clean {where} GROUP BY ALL)
SELECT {group}, {vals}{count} FROM (
  SELECT *, row_number() OVER (PARTITION BY {group} ORDER BY n DESC, {order}) AS rn FROM counted
) WHERE rn = 1
"""


def _share(key: str) -> str:
    return CENSUS_WITH + f"""
SELECT {key}, count(*) AS count,
  round((count(*) * 1.0 / sum(count(*)) OVER ())::DECIMAL(38,10), 2)::DOUBLE AS share
FROM census_clean GROUP BY {key}
"""


def _hours(key: str) -> str:
    return CENSUS_WITH + f"""
SELECT {key}, round(avg(hours_per_week)::DECIMAL(38,10), 2)::DOUBLE AS mean_hours FROM census_clean GROUP BY {key}
"""


WORKCLASS_INCOME = CENSUS_WITH + """
SELECT workclass, income, count(*) AS count FROM census_clean GROUP BY ALL ORDER BY income DESC, count DESC
"""
HOURS_BY_RACE = _hours("race")
SEX_SHARE = _share("sex")
HOURS_BY_OCCUPATION = _hours("occupation")
OCCUPATION_BY_EDUCATION = _commonest("education", ["occupation"])
OCCUPATION_BY_SEX = _commonest("sex", ["occupation"])
EDUCATION_BY_RACE = _commonest("race", ["education"])
SELF_EMPLOYED = _commonest("workclass", ["education", "sex", "race"], "WHERE contains(workclass, 'Self-emp')")
MARITAL_SHARE = _share("marital_status")
UNMARRIED_RACE = _commonest("married_status", ["race"], "WHERE married_status = 'no-married'")
INCOME_BY_MARRIED = _commonest("married_status", ["income"])
INCOME_BY_SEX = _commonest("sex", ["income"])
INCOME_BY_COUNTRY = _commonest("native_country", ["income"], "WHERE native_country IS NOT NULL", with_count=False)
WHITE_SHARE = _share("white_ratio")
