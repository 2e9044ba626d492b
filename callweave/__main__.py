"""Command line for the batch jobs that write outputs.

    python -m callweave district-report  --base DIR --out DIR [--month 0604] [--district Mukora]
    python -m callweave monthly-reports  --base DIR --out DIR [--district Mukora] [--months 0604,0605]
    python -m callweave district-reports --base DIR --out DIR
    python -m callweave ingest           --base DIR --out DIR
    python -m callweave clean-exports    --base DIR --out DIR
    python -m callweave mobility         --base DIR --out DIR
    python -m callweave contact-network  --base DIR --out DIR
    python -m callweave home-files       --base DIR --out DIR
    python -m callweave migration-forecast --base DIR --out DIR
    python -m callweave export-audit     --base DIR --out DIR
    python -m callweave mover-ranks      --base DIR --out DIR
    python -m callweave text-study       --base DIR --out DIR [--district Mukora]

``text-study`` reads text files, ``<base>/calls/<month>/*`` and ``<base>/homes/<month>/*``.  For the
others ``--base`` is the folder of landed tables (``<base>/call_lines.parquet`` ...).
A monthly run that was stopped goes on where it ended; ``--months`` runs these months again, finished or
not, and leaves the output of all others alone.  Master, partitions and memory
are those of ``spark-submit``.  Set ``spark.checkpoint.dir`` on the cluster; ``--checkpoint-dir`` is only
used when the session has none.
"""

from __future__ import annotations

import argparse

from callweave.plans import export_audit, exports, ingest, migration_study, mover_ranks, moves
from callweave.plans import network_jobs, reports, restart, text_study, travel
from callweave.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="callweave")
    parser.add_argument("job", choices=["district-report", "monthly-reports", "district-reports",
                                        "ingest", "clean-exports", "mobility", "contact-network",
                                        "home-files", "text-study", "migration-forecast",
                                        "export-audit", "mover-ranks"])
    parser.add_argument("--base", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--month", default="0604")
    parser.add_argument("--months", type=lambda text: text.split(","), default=None,
                        help="months to report, finished or not, for monthly-reports")
    parser.add_argument("--district", default="Mukora")
    parser.add_argument("--quarantine", default=None,
                        help="write call and home lines that are too short here instead of failing")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    out = args.out.rstrip("/")
    on_malformed = "fail"
    if args.quarantine and args.job in ("monthly-reports", "district-reports", "contact-network"):
        network_jobs.quarantine(spark, args.base, args.quarantine)
        on_malformed = "drop"
    if args.job == "district-report":
        reports.write_district_report(spark, args.base, out, args.month, args.district,
                                      quarantine_path=args.quarantine)
    elif args.job == "monthly-reports":
        restart.run_monthly_reports(spark, args.base, out, args.district,
                                    on_malformed=on_malformed, months=args.months)
    elif args.job == "district-reports":
        reports.write_per_district_reports(spark, args.base, out, on_malformed)
    elif args.job == "ingest":
        ingest.ingest_calls(spark, args.base, f"{out}/calls", f"{out}/call_quarantine")
        ingest.ingest_homes(spark, args.base, f"{out}/homes", f"{out}/home_quarantine")
    elif args.job == "clean-exports":
        cleaned = exports.clean_edge_exports(spark, args.base)
        exports.write_clean_edge_exports(cleaned, f"{out}/cleaned")
        exports.write_undirected_exports(
            exports.undirected_export_edges(spark, args.base, on_malformed="fail"),
            f"{out}/undirected")
        exports.write_degree_csv(
            exports.degree_csv_lines(spark, args.base, on_malformed="fail"), f"{out}/degrees")
    elif args.job == "mobility":
        exports.write_by_month_and_product(exports.consolidate_mobility_products(spark, args.base),
                                           f"{out}/modal")
        exports.write_by_month_and_product(exports.trim_cog_extracts(spark, args.base),
                                           f"{out}/cog_trimmed")
        sinks_out = exports.strip_mobility_parentheses(spark, args.base)
        sinks_out.write.mode("overwrite").parquet(f"{out}/stripped")
        travel.write_travel_radius(spark, args.base, out)
    elif args.job == "contact-network":
        network_jobs.write_contact_network(
            network_jobs.network(spark, args.base, on_malformed), out)
    elif args.job == "home-files":
        moves.write_home_lines(moves.home_locations_from_calls(spark, args.base), out)
    elif args.job == "migration-forecast":
        migration_study.write_forecast(spark, args.base, out)
    elif args.job == "export-audit":
        export_audit.write_export_audit(spark, args.base, out)
    elif args.job == "mover-ranks":
        mover_ranks.write_mover_ranks(spark, args.base, out)
    elif args.job == "text-study":
        text_study.write_text_study(spark, [f"{args.base}/calls/*"], [f"{args.base}/homes/*"], out,
                                    args.district)


if __name__ == "__main__":
    main()
