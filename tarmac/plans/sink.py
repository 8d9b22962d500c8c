"""Report sink: staged Parquet writes committed by rename, with a receipt for each.

A report is first written by Spark into a fresh staging folder inside the
output root, partitioned by scope. Each scope's folder is then renamed into
its final place, ``<root>/<report>`` or ``<root>/<scope>/<report>``, and a
``_SUCCESS`` marker is added. A final folder therefore either is complete or
lacks its marker, which is how a rerun recognises work left half done.

A receipt under ``<root>/_runs`` then says what the output was made from, how
many rows it has and what they hash to, also for a report without rows, which
has no folder. A rerun over the same input finds the receipt and has nothing to do; one
over other input replaces exactly the outputs whose rows have changed.

Nothing outside the staging folders this run created is ever deleted: an
incomplete or outdated final folder is moved aside into ``<root>/_superseded``
rather than appended to or removed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_SUCCESS"


class FileSystem:
    """Thin access to the Hadoop file system behind a path (local, HDFS, object store)."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._Path(p)

    def exists(self, p: str) -> bool:
        return self._fs.exists(self._Path(p))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self._Path(p))

    def rename(self, src: str, dst: str) -> bool:
        return self._fs.rename(self._Path(src), self._Path(dst))

    def delete(self, p: str) -> None:
        self._fs.delete(self._Path(p), True)

    def touch(self, p: str) -> None:
        self._fs.create(self._Path(p), True).close()

    def write_text(self, p: str, text: str, overwrite: bool = False) -> None:
        out = self._fs.create(self._Path(p), overwrite)
        out.write(bytearray(text.encode()))
        out.close()

    def read_text(self, p: str) -> str:
        stream = self._fs.open(self._Path(p))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(p))]


def join(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts if p != "")


def final_path(root: str, report: str, scope: str, prefix: str = "") -> str:
    """``<root>/<report>``, or ``<root>/<prefix><scope>/<report>`` for a scoped output."""
    return join(root, f"{prefix}{scope}", report) if scope else join(root, report)


def is_complete(fs: FileSystem, path: str) -> bool:
    return fs.exists(join(path, MARKER))


def set_aside(fs: FileSystem, root: str, path: str) -> None:
    """Move an incomplete or outdated final folder out of the way (never delete it)."""
    if fs.exists(path):
        aside = join(root, "_superseded")
        fs.mkdirs(aside)
        fs.rename(path, join(aside, f"{uuid.uuid4().hex}-{path.rstrip('/').split('/')[-1]}"))


def claim_output(fs: FileSystem, root: str, report: str, run: str) -> None:
    """Note in ``root`` which run ``report`` belongs to; raise ``ValueError`` if it belongs to another."""
    note = join(root, "_runs", f"{report}.txt")
    if not fs.exists(note):
        draft = join(root, "_runs", f"{report}-{uuid.uuid4().hex}.draft")
        fs.write_text(draft, run)
        fs.rename(draft, note)
    found = fs.read_text(note)
    if found != run:
        raise ValueError(f"{root} holds {report} of another run; choose another folder.\nThere: {found}\nHere: {run}")


@dataclass(frozen=True)
class Receipt:
    """What is known of a finished output: its input, rows, flagged rows and a hash of all rows in any order."""

    made_from: str | None
    rows: int
    flagged: int | None
    digest: str | None


def _receipt_path(root: str, report: str, scope: str) -> str:
    return join(root, "_runs", scope and quote(scope, safe=""), f"{report}.json")


def read_receipt(fs: FileSystem, root: str, report: str, scope: str, prefix: str = "") -> Receipt | None:
    """The receipt of an output that is there as its receipt says, else None."""
    path = _receipt_path(root, report, scope)
    if not fs.exists(path):
        return None
    try:
        receipt = Receipt(**json.loads(fs.read_text(path)))
    except ValueError:  # a run stopped while it wrote the receipt
        return None
    target = final_path(root, report, scope, prefix)
    there = is_complete(fs, target) if receipt.rows else not fs.exists(target)
    return receipt if there else None


def _digest(df: DataFrame) -> Column:
    # Hashes skip nulls, so where they are counts too.
    columns = [F.col(c) for c in df.columns if c != "_scope"]
    return F.sum(F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(38,0)")).cast("string")


def write_scoped(spark: SparkSession, df: DataFrame, root: str, report: str, order: list[Column], scopes: Iterable[str],
                 flagged: Column | None = None, made_from: str | None = None, prefix: str = "") -> dict[str, Receipt]:
    """Write ``df`` (with a text ``_scope`` column) as one final folder per scope, and return the receipts.

    Rows are range-sorted by scope and ``order``, so each scope's files hold its
    rows in presentation order. Of ``scopes``, one without rows gets no folder,
    and one whose folder already holds the same rows keeps it. ``flagged`` says
    which rows count as flagged.
    """
    fs = FileSystem(spark, root)
    staging = join(root, "_staging", f"{report}-{uuid.uuid4().hex}")
    df.orderBy("_scope", *order).write.partitionBy("_scope").parquet(staging)
    # Spark names the folder of an empty scope after its own word for NULL.
    folders = {"" if name.endswith("=__HIVE_DEFAULT_PARTITION__") else unquote(name.split("=", 1)[1]): name
               for name in fs.children(staging) if name.startswith("_scope=")}
    receipts = {}
    for scope in scopes:
        target = final_path(root, report, scope, prefix)
        before = read_receipt(fs, root, report, scope, prefix)
        receipt = Receipt(made_from, 0, None if flagged is None else 0, None)
        if scope in folders:
            written = spark.read.schema(df.drop("_scope").schema).parquet(join(staging, folders[scope]))
            marked = F.lit(None).cast("long") if flagged is None else F.count_if(flagged)
            receipt = Receipt(made_from, *written.agg(F.count("*"), marked, _digest(written)).first())
        if not (before and receipt.rows and before.digest == receipt.digest):
            set_aside(fs, root, target)
            if receipt.rows:
                fs.mkdirs(target.rsplit("/", 1)[0])
                fs.rename(join(staging, folders[scope]), target)
                fs.touch(join(target, MARKER))
        fs.write_text(_receipt_path(root, report, scope), json.dumps(asdict(receipt)), overwrite=True)
        receipts[scope] = receipt
    fs.delete(staging)
    return receipts
