"""File sources and sinks: round trips through real files written by the test."""

from __future__ import annotations

import io
import json
import os
import zipfile
from tunestar.sources.archives import read_zipped_lines


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_zip_archives_yield_every_line(spark, scratch):
    root = os.path.join(scratch, "zips")
    os.makedirs(root)
    members = {"log_data/2026/03/a.json": ["{}", "", "{}", " x "], "log_data/2026/03/b.json": ["é"]}
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, lines in members.items():
            zf.writestr(name, "".join(v + "\n" for v in lines))
    with open(os.path.join(root, "2026-03.zip"), "wb") as fh:
        fh.write(buf.getvalue())
    got = sorted(tuple(r) for r in read_zipped_lines(spark, root).collect())
    want = sorted(("2026-03.zip", m, v) for m, lines in members.items() for v in lines)
    assert got == want
