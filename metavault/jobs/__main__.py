"""Run one job: ``python -m metavault.jobs [--catalog C] NAME DATA_DIR [OUTPUT]``.

Without OUTPUT the first rows are printed; with it the result is written
there as Parquet.  ``--catalog`` names the source catalog of catalog jobs
(default: the first catalog with a restored replica).
``python -m metavault.jobs --list`` lists the jobs.
"""

from __future__ import annotations

import sys

from metavault.jobs.params import SOURCE_CATALOG_SETTING
from metavault.jobs.registry import JOBS
from metavault.session import build_session


def main(argv: list[str]) -> int:
    if argv[:1] == ["--list"]:
        for name, job in sorted(JOBS.items()):
            print(f"{name}: {(job.__doc__ or '').strip().splitlines()[0]}")
        return 0
    catalog = None
    if argv[:1] == ["--catalog"] and len(argv) > 1:
        catalog, argv = argv[1], argv[2:]
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__, file=sys.stderr)
        return 2
    spark = build_session()
    if catalog:
        spark.conf.set(SOURCE_CATALOG_SETTING, catalog)
    result = JOBS[argv[0]](spark, argv[1])
    if len(argv) > 2:
        result.write.mode("errorifexists").parquet(argv[2])
    else:
        result.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
