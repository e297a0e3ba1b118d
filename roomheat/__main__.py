"""Run one job from the command line and store its result as Parquet.

    python -m roomheat <module>.<job> <tables_dir> <output_path> [name=value ...]

``module`` is one of the ``roomheat.plans`` modules (for example
``hourly_reports``) and ``job`` a function in it; extra ``name=value`` pairs
are passed as keyword arguments: integers, ``true`` and ``false`` are converted,
and a value with commas is a list (``categories=X,`` for one). Example:

    python -m roomheat hourly_reports.category_day_summary /data/tables /out/day day=2020-01-15
"""

from __future__ import annotations

import importlib
import sys

from roomheat.session import build_session


def _value(text: str):
    if "," in text:
        return [_value(part) for part in text.split(",") if part]
    if text.lower() in ("true", "false"):
        return text.lower() == "true"
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str]) -> int:
    if len(argv) < 3 or "." not in argv[0]:
        print(__doc__)
        return 2
    module_name, job_name = argv[0].split(".", 1)
    module = importlib.import_module("roomheat.plans." + module_name)
    job = getattr(module, job_name)
    kwargs = dict(arg.split("=", 1) for arg in argv[3:])
    spark = build_session("roomheat-" + job_name)
    result = job(spark, argv[1], **{k: _value(v) for k, v in kwargs.items()})
    result.write.mode("overwrite").parquet(argv[2])
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
