"""Command line for scheduled runs: ``python -m kpiforge <job> <raw_dir> [options]``.

Jobs: ``refresh`` (clean, gate, load; exit status 1 when a contract fails),
``gate`` (check and log contracts only; exit status 1 on failure),
``quality``, ``explain``, ``alerts``, ``export`` and ``usage-stream``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from kpiforge.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="kpiforge")
    parser.add_argument("job", choices=["refresh", "gate", "quality", "explain", "alerts", "export",
                                        "usage-stream"])
    parser.add_argument("raw_dir")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    parser.add_argument("--dry-run", action="store_true", help="alerts: do not send, record a dry run")
    args = parser.parse_args(argv)

    from kpiforge.operators.quality import DEFAULT_AS_OF
    from kpiforge.operators.rules import dry_run_transport, http_transport
    from kpiforge.plans import jobs
    from kpiforge.plans.mart import OpsMart
    from kpiforge.sources.store import TableStore, new_run_id
    from kpiforge.streaming import usage

    spark = build_session()
    as_of = args.as_of or DEFAULT_AS_OF
    if args.job in ("refresh", "gate"):
        store, mart, run_id = TableStore.for_input(spark, args.raw_dir), OpsMart(spark, args.raw_dir, as_of), new_run_id()
        if args.job == "gate":
            outcome = jobs.run_contract_gate(store, mart, run_id)
            outcome.rows.show(truncate=False)
            return 0 if outcome.passed else 1
        rows = jobs.mart_refresh(spark, args.raw_dir, as_of)
        rows.show(truncate=False)
        return 0 if all(r.status == "passed" for r in rows.collect()) else 1
    if args.job == "quality":
        jobs.quality_report(spark, args.raw_dir, as_of).show(truncate=False)
    elif args.job == "explain":
        print(f"explained {jobs.explain_batch(spark, args.raw_dir).count()} anomalies")
    elif args.job == "alerts":
        transport = dry_run_transport if args.dry_run else http_transport
        jobs.anomaly_run(spark, args.raw_dir, transport=transport).show()
    elif args.job == "export":
        jobs.mart_csv_export(spark, args.raw_dir).show(truncate=False)
    elif args.job == "usage-stream":
        print(f"usage log holds {usage.usage_log_stream(spark, args.raw_dir).count()} requests")
    return 0


if __name__ == "__main__":
    sys.exit(main())
