"""Run a marketlake job from the command line (for example under spark-submit).

    python -m marketlake full_refresh /data/landing --namespace marketplace
    python -m marketlake customer_rfm /data/landing --output /data/out/rfm

A job's result is shown, or written as Parquet to ``--output``.
"""

from __future__ import annotations

import argparse
import inspect

from marketlake.jobs import analytics, files, incremental, model, streams

MODULES = (model, analytics, files, incremental, streams)


def available_jobs() -> dict:
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "raw_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="marketlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("landing", help="folder holding the raw sources")
    parser.add_argument("--namespace", help="database to publish into (jobs that publish)")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    from marketlake.session import build_session
    spark = build_session(args.master)
    fn = jobs[args.job]
    kwargs = {}
    if args.namespace and "namespace" in inspect.signature(fn).parameters:
        kwargs["namespace"] = args.namespace
    result = fn(spark, args.landing, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
