"""Command line: run one catalog job on a data folder.

    python -m skytiles list
    python -m skytiles run partition_adaptive /data/catalog --out /data/layouts/adaptive [--show 20]
    python -m skytiles partition /landing/source /data/layouts/overlap --frame equatorial --margin 0.05

``run`` takes a folder holding the catalog tables (detections.parquet,
sky_objects.parquet, detection_lines.parquet, object_lines.parquet,
manifest_lines.parquet); ``partition`` reads raw ``*.csv`` landing files.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from skytiles.jobs import alternatives, grids, ingest, lines, manifests, measures, objects, search, splitting, streams, writes

MODULES = (grids, splitting, lines, writes, manifests, ingest, objects, measures, search, alternatives, streams)


def _jobs() -> dict:
    out = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_data = [p.name for p in params[:2]] == ["spark", "data_dir"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_data and rest_optional and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame"):
                out[name.removesuffix("_job")] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="skytiles")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job on a folder of catalog tables")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="result folder for jobs that write (default: under the checkpoint folder)")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    part = sub.add_parser("partition", help="partition raw *.csv landing files")
    part.add_argument("source")
    part.add_argument("result")
    part.add_argument("--frame", default="equatorial", choices=["equatorial", "ecliptic", "legacy"])
    part.add_argument("--margin", type=float, default=None)
    part.add_argument("--cap", type=int, default=None)
    part.add_argument("--rounding", default="floor", choices=["floor", "ceil"])
    part.add_argument("--rounds", type=int, default=1)
    part.add_argument("--on-invalid", default="quarantine", choices=["quarantine", "error"])
    part.add_argument("--format", default="parquet", choices=["parquet", "text"], help="text: block id, tab and line")
    part.add_argument("--target-bytes", type=int, help="size of a block; the grid's shape then follows from the measured files")
    args = parser.parse_args(argv)

    jobs = _jobs()
    if args.cmd == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    from skytiles.session import build_session
    spark = build_session()
    if args.cmd == "partition":
        from skytiles.plans.partition import PartitionSpec
        spec = PartitionSpec(frame=args.frame, margin=args.margin, cap=args.cap, rounding=args.rounding,
                             max_rounds=args.rounds)
        data, manifest = writes.partition_files(spark, args.source, args.result, spec, args.on_invalid, args.format, args.target_bytes)
        print(f"data: {data}\nmanifest: {manifest}")
        return 0
    fn = jobs.get(args.job)
    if fn is None:
        print(f"unknown job {args.job!r}; see 'python -m skytiles list'", file=sys.stderr)
        return 2
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(fn).parameters else {}
    fn(spark, args.data_dir, **kwargs).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
