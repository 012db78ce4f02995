"""Command line: run the weekly rebuild, check table health, or run one job.

    python -m tillroll refresh <folder> [--root DIR]       full rebuild, ends with the health check
    python -m tillroll resume <folder> [--root DIR]        finish a rebuild that stopped part-way
    python -m tillroll incremental <folder> [--root DIR]   merge new deliveries into the star tables
    python -m tillroll health [--root DIR]                 row counts and status of the published tables
    python -m tillroll job <name> <folder> [--limit N]     run one job and print its rows

Any scheduler can run these on a cluster through ``spark-submit``; the session
settings (warehouse and checkpoint folders, shuffle partitions) come from the
cluster's configuration.
"""

from __future__ import annotations

import argparse
import logging
import sys

from tillroll.plans import audits, customers, lines, products, refresh, reporting
from tillroll.session import build_session

JOB_MODULES = (lines, customers, products, reporting, audits)


def _job(name: str):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for command in ("refresh", "resume", "incremental"):
        p = sub.add_parser(command)
        p.add_argument("folder")
        p.add_argument("--root")
    p = sub.add_parser("health")
    p.add_argument("--root")
    p = sub.add_parser("job")
    p.add_argument("name")
    p.add_argument("folder")
    p.add_argument("--limit", type=int, default=20)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = build_session("tillroll")
    try:
        if args.command == "refresh":
            result = refresh.full_refresh(spark, args.folder, args.root)
        elif args.command == "resume":
            result = refresh.resume_refresh(spark, args.folder, args.root)
        elif args.command == "incremental":
            result = refresh.incremental_refresh(spark, args.folder, args.root)
        elif args.command == "health":
            result = refresh.table_health(spark, args.root)
        else:
            result = _job(args.name)(spark, args.folder).limit(args.limit)
        result.show(truncate=False)
        if args.command == "health" and not all(row["all_ok"] for row in result.collect()):
            return 1
        return 0
    except refresh.RefreshError as err:
        logging.getLogger("tillroll").error("%s", err)
        return 1
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
