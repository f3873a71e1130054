"""Run one job from the command line.

    python -m tessera reports.top_songs /data/music
    python -m tessera geo.location_grid_build /data/geo --out /data/out/grid --master local[8]

The job is ``<module>.<function>`` in :mod:`tessera.plans`; it is called with
the session and the input folder.  Its result is shown (``--show`` rows) or,
with ``--out``, written there as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from tessera.session import build_session


def resolve(job: str):
    module_name, _, func_name = job.rpartition(".")
    if not module_name or not func_name:
        raise SystemExit(f"job must look like module.function, got {job!r}")
    module = importlib.import_module(f"tessera.plans.{module_name}")
    try:
        return getattr(module, func_name)
    except AttributeError as exc:
        raise SystemExit(f"no job {func_name!r} in tessera.plans.{module_name}") from exc


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function in tessera.plans, e.g. reports.top_songs")
    parser.add_argument("input_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    spark = build_session(args.master)
    result = fn(spark, args.input_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
