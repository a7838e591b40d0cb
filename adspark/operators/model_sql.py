"""The relational model in DuckDB SQL, used to state query results independently of Spark.

`relational_model.sql` (beside this module) defines the model tables as
common table expressions over the raw deliveries; `with_relational_model`
prefixes a query body with them.
"""

from __future__ import annotations

from importlib import resources


def relational_model_ctes() -> str:
    return resources.files("adspark.operators").joinpath("relational_model.sql").read_text()


def with_relational_model(body: str) -> str:
    """A full statement: WITH <model tables> <body>."""
    lines = [ln for ln in relational_model_ctes().splitlines() if not ln.lstrip().startswith("--")]
    return "WITH " + "\n".join(lines) + "\n" + body
