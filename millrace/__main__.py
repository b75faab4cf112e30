"""Run one job over a data folder and write its result as Parquet.

    python -m millrace JOB DATA_DIR OUTPUT [--master local[8]]
    python -m millrace score INPUT OUTPUT --source text --sink topic --work FOLDER [--model FILE]
    python -m millrace --list

``score`` runs the scoring job between any two of its transports; see
:func:`millrace.plans.scoring_jobs.score_job` for what INPUT and OUTPUT name.
"""

from __future__ import annotations

import argparse
import inspect

from millrace.plans import form_jobs, kv_jobs, message_jobs, scoring_jobs, staff_jobs, stream_jobs, text_jobs

_MODULES = (text_jobs, scoring_jobs, staff_jobs, kv_jobs, form_jobs, message_jobs, stream_jobs)


def jobs() -> dict:
    """Every public function of the job modules that takes ``(spark, data_dir)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and all(
                p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m millrace", description="Run a job over a folder of Parquet tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    for option in ("--source", "--sink", "--work", "--model", "--source-table"):
        parser.add_argument(option, help="for the job score")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job == "score":
        available["score"] = None
        if not (args.source and args.sink and args.work):
            parser.error("score needs --source, --sink and --work")
    if args.job not in available or not args.data_dir or not args.output:
        parser.error("give a job from --list, a data folder and an output folder")
    from millrace.session import build_session, ship_package

    spark = build_session(f"millrace-{args.job}", master=args.master)
    ship_package(spark)
    if args.job == "score":
        scoring_jobs.score_job(spark, args.source, args.sink, args.data_dir, args.output, args.work,
                               source_table=args.source_table, model=args.model)
        return 0
    available[args.job](spark, args.data_dir).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
