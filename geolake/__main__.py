"""Command-line entry for ``spark-submit`` (or ``python -m geolake``).

Subcommands run the pipeline's jobs against any Hadoop URI:

    extract   release folder -> zstd extracts for a region
    publish   copy staged extracts to a destination prefix
    load      extracts -> stamped catalog tables
    crawl     build a listing of real storage, discover datasets and register them
    count     row counts per theme of the loaded tables

The session comes from the environment (master, checkpoint folder and so on are
set by ``spark-submit``); each command prints its result table.
"""

from __future__ import annotations

import argparse
import sys

from geolake.model import DEFAULT_DATABASE, DEFAULT_REGION, DEFAULT_RELEASE, Region, extract_path, resolve_datasets


def _region(text: str | None) -> Region:
    if not text:
        return DEFAULT_REGION
    parts = [float(v) for v in text.split(",")]
    if len(parts) != 4:
        raise argparse.ArgumentTypeError("region must be min_lon,min_lat,max_lon,max_lat")
    return Region(*parts)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="geolake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    def datasets(p):
        p.add_argument("--dataset", action="append", default=[], help="theme:type, repeatable; default: the three defaults")

    p = sub.add_parser("extract", help="extract datasets of a release for a region")
    p.add_argument("--source", required=True, help="root holding release/{release}/theme=/type= folders")
    p.add_argument("--out", required=True, help="folder for {theme}_{type}.parquet extracts")
    p.add_argument("--release", default=DEFAULT_RELEASE)
    p.add_argument("--region", default=None, help="min_lon,min_lat,max_lon,max_lat")
    p.add_argument("--sort-within-files", action="store_true", help="sort each output file by bbox.xmin")
    p.add_argument("--resume", action="store_true", help="skip datasets a stopped run had finished")
    datasets(p)

    p = sub.add_parser("publish", help="copy every staged extract to a destination prefix")
    p.add_argument("--staging", required=True)
    p.add_argument("--dest", required=True, help="destination root")
    p.add_argument("--prefix", default="canada/raw")

    p = sub.add_parser("load", help="load extracts into stamped tables")
    p.add_argument("--extracts", required=True, help="folder holding {theme}_{type}.parquet extracts")
    p.add_argument("--database", default=DEFAULT_DATABASE)
    p.add_argument("--database-location", default=None)
    datasets(p)

    p = sub.add_parser("crawl", help="discover datasets in storage and register them")
    p.add_argument("--root", required=True, help="bucket or folder to list")
    p.add_argument("--prefix", default=f"release/{DEFAULT_RELEASE}/")
    p.add_argument("--database", default=DEFAULT_DATABASE)

    p = sub.add_parser("count", help="row counts per theme of the loaded tables")
    p.add_argument("--database", default=DEFAULT_DATABASE)
    datasets(p)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from geolake.session import build_session

    spark = build_session(app_name=f"geolake-{args.command}")
    if args.command == "extract":
        from geolake.plans.extract import ReleaseFolderSource, extract_all

        result = extract_all(
            spark,
            ReleaseFolderSource(args.source),
            args.out,
            args.dataset,
            args.release,
            _region(args.region),
            sort_within_files=args.sort_within_files,
            resume=args.resume,
        )
    elif args.command == "publish":
        from geolake.plans.extract import publish_extracts

        result = publish_extracts(spark, args.staging, args.dest, args.prefix)
    elif args.command == "load":
        from geolake.plans.load import load_tables

        extracts = [(d, extract_path(args.extracts, d)) for d in resolve_datasets(args.dataset)]
        result = load_tables(spark, extracts, args.database, database_location=args.database_location)
    elif args.command == "crawl":
        from geolake.plans import catalog
        from geolake.sources.listing import list_storage

        root = args.root.rstrip("/")
        bucket = root.rsplit("/", 1)[-1]
        report = catalog.discover_datasets(list_storage(spark, root, bucket), args.prefix).cache()
        catalog.register_discovered(spark, report, args.database, root.rsplit("/", 1)[0])
        result = report
    else:
        from geolake.plans.reports import count_by_theme

        result = count_by_theme(spark, args.database, args.dataset)
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
