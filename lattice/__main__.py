"""Command line: run a query or a file job on a Spark session.

    python -m lattice query edges.apriori /data/tables --show 20
    python -m lattice query landed.bicliques_apriori /data/tables --out /data/reports/k22
    python -m lattice job city_count_by_name_job landing/city landing/country out/by_name out/quarantine
    python -m lattice job bicliques_son_job landing/graph out/bicliques out/quarantine

``query`` takes ``<module>.<function>`` from ``lattice.plans`` and a folder of
Parquet tables; ``job`` takes a function of ``lattice.plans.jobs`` and its
folders. The session comes from ``spark-submit`` or the environment; set
``spark.checkpoint.dir`` to shared storage for the mining queries.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from lattice.plans import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="lattice")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query", help="run a query over a folder of Parquet tables")
    q.add_argument("name", help="<module>.<function> of lattice.plans, e.g. edges.apriori")
    q.add_argument("data_dir")
    q.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    q.add_argument("--out", help="write the result as Parquet to this new folder")
    j = sub.add_parser("job", help="run a file job of lattice.plans.jobs")
    j.add_argument("name")
    j.add_argument("paths", nargs="+")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"lattice {args.name}").getOrCreate()
    if args.command == "query":
        module_name, _, function = args.name.rpartition(".")
        module = importlib.import_module(f"lattice.plans.{module_name}")
        result = getattr(module, function)(spark, args.data_dir)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    else:
        getattr(jobs, args.name)(spark, *args.paths)


if __name__ == "__main__":
    main()
