"""Reference SQL for the community queries, in DuckDB's dialect, over the view ``communities``.

Restated in plain SQL, independently of the DataFrame code; the test suite
checks that both give the same rows. Totals are summed as exact decimals
parsed straight from the text.
"""

from __future__ import annotations

_DEC = r"'^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$'"


def _dec(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, {_DEC}) THEN TRY_CAST({c} AS DECIMAL(30,10)) END)"


def _dbl(c: str) -> str:
    return f"(CASE WHEN regexp_matches({c}, {_DEC}) THEN TRY_CAST({c} AS DOUBLE) END)"


_STATE = r"(CASE WHEN regexp_matches(state, '^\s*[+-]?\d+\s*$') THEN TRY_CAST(state AS INTEGER) END)"


def _rank(measure: str, name: str) -> str:
    return f"""
SELECT {_STATE} AS state, communityname, round(sum(coalesce({_dec(measure)}, 0)), 2)::DOUBLE AS {name}
FROM communities GROUP BY 1, 2 ORDER BY {name} DESC
"""


POLICE_BUDGET = _rank("PolicOperBudg", "police_budget")
VIOLENT_CRIME = _rank("ViolentCrimesPerPop", "violent_crimes")
POPULATION = _rank("population", "population")
BLACK_SHARE = _rank("racepctblack", "black_share")
WAGE_SHARE = _rank("pctWWage", "wage_share")
YOUNGEST = f"""
SELECT {_STATE} AS state, communityname, round(sum(coalesce({_dec('agePct12t21')}, 0)), 2)::DOUBLE AS young
FROM communities GROUP BY 1, 2 ORDER BY young DESC, state ASC NULLS LAST, communityname ASC NULLS LAST LIMIT 1
"""


def _corr(x: str, y: str) -> str:
    return f"""
WITH pairs AS (SELECT {_dbl(x)} AS x, {_dbl(y)} AS y FROM communities),
s AS (SELECT count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n,
             var_pop(x) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS vx,
             var_pop(y) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS vy,
             corr(y, x) AS r FROM pairs)
SELECT CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN round(r::DECIMAL(38,10), 2)::DOUBLE END AS corr FROM s
"""


CORR_BUDGET_CRIME = _corr("PolicOperBudg", "ViolentCrimesPerPop")
CORR_WHITE_POLICE_BUDGET = _corr("PctPolicWhite", "PolicOperBudg")
CORR_POPULATION_BUDGET = _corr("population", "PolicOperBudg")
CORR_POPULATION_CRIME = _corr("population", "ViolentCrimesPerPop")
CORR_INCOME_CRIME = _corr("medIncome", "ViolentCrimesPerPop")

_RACES = ["racepctblack", "racePctWhite", "racePctAsian", "racePctHisp"]
MOST_VIOLENT = f"""
WITH t AS (
  SELECT {_STATE} AS state, communityname, {', '.join(f'{_dbl(c)} AS {c}' for c in _RACES)},
         {_dbl('ViolentCrimesPerPop')} AS ViolentCrimesPerPop
  FROM communities
)
SELECT * FROM t ORDER BY ViolentCrimesPerPop DESC NULLS LAST, state ASC NULLS LAST, communityname ASC NULLS LAST,
  {', '.join(f'{c} ASC NULLS LAST' for c in _RACES)} LIMIT 10
"""

SENTINEL_PROFILE = """
SELECT name AS "column", count(*) FILTER (WHERE value = '?') AS missing
FROM communities UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
GROUP BY name
"""
