"""Library code brings no data rows to the driver: the only collects read bounded metadata."""

from __future__ import annotations

import pathlib
import re

import metavault

# The few places that read small, bounded results on the driver, and why.
ALLOWED = {
    ("plans/ledger_backup.py", "committed_runs"): "progress records, one per backup run",
    ("plans/ledger_backup.py", "recopy_late"): "one count per committed run",
    ("plans/history.py", "recorded_backups"): "log records, one per recorded backup",
    ("plans/compare.py", "compare_catalog"): "relation names of a failed gate",
    ("jobs/params.py", "source_catalog"): "one aggregated catalog name",
    ("jobs/params.py", "stored_catalog"): "one aggregated catalog name",
    ("jobs/catalog.py", "_Backup"): "one aggregated catalog name",
    ("plans/repair.py", "repair_partitions"): "partitions that only the replica has",
    ("plans/ledger_backup.py", "backup_increment"): "one aggregated watermark",
}


def test_collects_are_bounded():
    root = pathlib.Path(metavault.__file__).parent
    found = set()
    for path in root.rglob("*.py"):
        if path.parent.name == "llm":  # classifiers and counts with bounds of their own
            continue
        current = None
        for line in path.read_text().splitlines():
            m = re.match(r"(?:def|class) (\w+)", line)
            if m:
                current = m.group(1)
            if re.search(r"(?<!\bF)\.(collect|first|take|toPandas|toLocalIterator)\(", line):
                found.add((str(path.relative_to(root)), current))
    assert found <= set(ALLOWED), found - set(ALLOWED)
