"""Command line: run the Silver job, publish Gold, ingest JSON or write any report.

    python -m strata refresh --bronze DIR --lake DIR [--resume]
    python -m strata publish --lake DIR --gold DIR
    python -m strata ingest --landing DIR --lake DIR
    python -m strata query NAME --source DIR [--out DIR] [--show N]
    python -m strata list

Runs on the session `spark-submit` provides, or a local one when started with plain Python.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from strata.session import build_session


def _session(master: str | None) -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    return build_session(master or "local[*]")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master when no session is active (default local[*])")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("refresh", help="write all Silver tables from Bronze")
    p.add_argument("--bronze", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--resume", action="store_true", help="finish a stopped run instead of starting a new one")
    p = sub.add_parser("publish", help="copy the newest Silver run to Gold")
    p.add_argument("--lake", required=True)
    p.add_argument("--gold", required=True)
    p = sub.add_parser("ingest", help="load JSON-lines landing folders into Bronze")
    p.add_argument("--landing", required=True)
    p.add_argument("--lake", required=True)
    p = sub.add_parser("query", help="run one report over a folder of source tables")
    p.add_argument("name")
    p.add_argument("--source", required=True)
    p.add_argument("--out", help="write the result as Parquet here (replacing it) instead of showing it")
    p.add_argument("--show", type=int, default=20)
    sub.add_parser("list", help="list the report names")
    args = parser.parse_args(argv)

    from strata.plans.catalog import queries
    if args.command == "list":
        print("\n".join(queries()))
        return 0
    spark = _session(args.master)
    if args.command == "refresh":
        from strata.plans.refresh import silver_refresh_job
        silver_refresh_job(spark, args.bronze, args.lake, resume=args.resume).show(truncate=False)
    elif args.command == "publish":
        from strata.sources.publish import publish_silver
        publish_silver(spark, args.lake, args.gold).show(truncate=False)
    elif args.command == "ingest":
        from strata.sources.json_ingest import ingest_json
        ingest_json(spark, args.landing, args.lake).show(truncate=False)
    else:
        found = queries()
        if args.name not in found:
            print(f"unknown report {args.name!r}; see `python -m strata list`", file=sys.stderr)
            return 2
        df = found[args.name](spark, args.source)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
