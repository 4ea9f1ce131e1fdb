"""Helpers that stage a table as several files, so a stream sees several micro-batches."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq


def time_bounds(paths_and_columns: list[tuple[str, str]], parts: int) -> list:
    """Shared time boundaries splitting several tables into ``parts`` windows."""
    values = []
    for path, col in paths_and_columns:
        t = pq.read_table(path, columns=[col]).column(col)
        values.append(pc.cast(t, pa.timestamp("us")))
    allv = pa.chunked_array([c for v in values for c in v.chunks])
    lo = pc.min(allv).as_py()
    hi = pc.max(allv).as_py()
    step = (hi - lo) / parts
    return [lo + step * i for i in range(1, parts)]


def split_by_time(path: str, col: str, bounds: list, out_dir: str) -> list[str]:
    """Write the rows of each time window to its own file, in window order."""
    os.makedirs(out_dir, exist_ok=True)
    table = pq.read_table(path)
    ts = pc.cast(table.column(col), pa.timestamp("us"))
    edges = [None, *bounds, None]
    files = []
    for i in range(len(edges) - 1):
        mask = pa.array([True] * table.num_rows)
        if edges[i] is not None:
            mask = pc.and_(mask, pc.greater_equal(ts, pa.scalar(edges[i], pa.timestamp("us"))))
        if edges[i + 1] is not None:
            mask = pc.and_(mask, pc.less(ts, pa.scalar(edges[i + 1], pa.timestamp("us"))))
        part = table.filter(mask)
        f = os.path.join(out_dir, f"part-{i:04d}.parquet")
        pq.write_table(part, f)
        files.append(f)
    return files


def move_in(files: list[str], dest: str) -> None:
    """Place staged files into a stream's source folder, one after another."""
    os.makedirs(dest, exist_ok=True)
    for f in files:
        target = os.path.join(dest, os.path.basename(f))
        with open(f, "rb") as src, open(target, "wb") as dst:
            dst.write(src.read())
        now = time.time()
        os.utime(target, (now, now))
        time.sleep(0.02)


def drop_last_commit(checkpoint: str) -> None:
    """Forget the last committed micro-batch so the next run replays it."""
    commits = os.path.join(checkpoint, "commits")
    names = sorted((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(os.path.join(commits, names[-1]))
    crc = os.path.join(commits, f".{names[-1]}.crc")
    if os.path.exists(crc):
        os.remove(crc)
