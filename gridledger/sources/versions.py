"""Published versions of a store: readers see all of an update or nothing of it.

An update first writes its data into new folders, which no reader looks at, and then publishes a small
document that says which folders the store consists of now.  Publishing creates one file, so it happens
at once; whatever an update wrote before it stopped is never seen.  Folders of older versions stay, so
readers that began with them finish undisturbed; ``README.md`` says which of them can be removed.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from gridledger.sources.listing import file_names


class Versions:
    """Numbered documents ``<path>/<number>.json``; the highest complete one counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _open(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def read(self) -> tuple[int, dict]:
        """The current version's number and document; 0 and an empty one before the first."""
        names = {int(name.rsplit("/", 1)[1].removesuffix(".json")): name for name in file_names(self.spark, f"{self.path}/*.json")}
        for number in sorted(names, reverse=True):
            fs, path = self._open(names[number])
            stream = fs.open(path)
            try:
                text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            finally:
                stream.close()
            try:
                return number, json.loads(text)
            except ValueError:  # its writer stopped, or is still writing
                continue
        return 0, {}

    def publish(self, replaces: int, document: dict) -> None:
        """Make ``document`` the current version after number ``replaces``.

        Fails if another update was published since that version was read; running the update again
        then starts from the new state.
        """
        taken = [int(name.rsplit("/", 1)[1].removesuffix(".json")) for name in file_names(self.spark, f"{self.path}/*.json")]
        if self.read()[0] != replaces:
            raise RuntimeError(f"{self.path}: another update was published meanwhile")
        fs, path = self._open(f"{self.path}/{max(taken, default=0) + 1}.json")
        stream = fs.create(path, False)  # fails if the file exists
        stream.write(bytearray(json.dumps(document).encode()))
        stream.close()
