"""Reading a folder of landed response files into the landing table.

Each response is one UTF-8 file at ``feed=<feed>/pipeline_date=<yyyy-mm-dd>/status=<status>/<request_key>``.
The path levels become typed columns, the file name is the request key, and the body
is the whole file decoded as UTF-8, line ends and white space included. An empty file is
a response with an empty body.

Responses are many and small. Tasks therefore list the folders, level by level, and share out the
files evenly: a file scan would hold every path in the driver and plan a task for every few files.
"""

from pyarrow import RecordBatch, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds import schemas

_LAYOUT = r"feed=([^/]*)/pipeline_date=([^/]*)/status=([^/]*)/([^/]+)$"
#: Tasks that list the folders of one level.
LISTERS = 64
#: Bytes of bodies that a task gathers before it hands them on, about.
BATCH_BYTES = 8 * 1024 * 1024


def _from_path(path, body) -> list:
    return [
        F.regexp_extract(path, _LAYOUT, 1).alias("feed"),
        F.regexp_extract(path, _LAYOUT, 4).alias("request_key"),
        F.try_to_date(F.regexp_extract(path, _LAYOUT, 2), "yyyy-MM-dd").alias("pipeline_date"),
        F.regexp_extract(path, _LAYOUT, 3).try_cast("int").alias("status"),
        body.alias("body"),
    ]


def _inside(folders: DataFrame, folder: str, kind: fs.FileType) -> DataFrame:
    """Paths of one kind right inside ``folders``. Names that begin with a dot or an underscore are not data."""

    def entries(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                found = [e.path for e in store.get_file_info(fs.FileSelector(path)) if e.type == kind and e.base_name[0] not in "._"]
                yield RecordBatch.from_pydict({"path": found}, schema=batch.schema)

    return folders.mapInArrow(entries, "path string")


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    def contents(batches):
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            paths, bodies, size = [], [], 0
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(path, compression=None) as file:
                    bodies.append(file.read())
                paths.append(path)
                size += len(bodies[-1])
                if size >= BATCH_BYTES:
                    yield RecordBatch.from_pydict({"path": paths, "content": bodies})
                    paths, bodies, size = [], [], 0
            if paths:
                yield RecordBatch.from_pydict({"path": paths, "content": bodies})

    found = spark.createDataFrame([(fs.FileSystem.from_uri(folder)[1],)], "path string")
    for _ in ("feed", "pipeline_date", "status"):
        found = _inside(found, folder, fs.FileType.Directory).repartition(LISTERS, "path")
    files = _inside(found, folder, fs.FileType.File).repartition("path").mapInArrow(contents, "path string, content binary")
    return files.select(*_from_path(F.col("path"), F.decode("content", "UTF-8"))).select(*schemas.PAYLOADS.fieldNames())
