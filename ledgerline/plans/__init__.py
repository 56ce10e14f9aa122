"""One job per report: (spark, root, settings) -> DataFrame, with a plain-SQL statement where one exists."""
