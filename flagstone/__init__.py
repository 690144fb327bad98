"""flagstone: data-quality flagging, cleansing and reporting on Spark DataFrames.

The package is a set of lazy DataFrame -> DataFrame operators and Column
builders, plus ready-made jobs for aviation (airports, planes, flights),
online-retail invoice lines, census and community-crime tables.

Layout:
    sources    reading tables as text or typed by name, the stage store, SQL views
    functions  Column builders: missing values, character classes, number parsing,
               ordered first-match rules, clock arithmetic, keyword classes
    operators  rule application and code counts, profiles, role joins,
               group statistics, shares, top-k and top-per-group, correlation
    plans      the concrete jobs and reports for each dataset
    streaming  the flights audit over a stream of arriving files
"""

__version__ = "0.1.0"
