"""DuckDB SQL stating what a query returns, kept beside the query's code.

Each ``<name>.sql`` file in this package (or in ``daybatch.streaming``) is a
query over the tables registered as views under their names; tests compare
the Spark job with it.
"""

from importlib import resources

PACKAGES = ("daybatch.plans", "daybatch.streaming")


def result_sql(name: str) -> str:
    for pkg in PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_bytes().decode("utf-8")
    raise KeyError(name)


def available() -> list[str]:
    out = []
    for pkg in PACKAGES:
        out += [p.name[:-4] for p in resources.files(pkg).iterdir() if p.name.endswith(".sql")]
    return sorted(out)
