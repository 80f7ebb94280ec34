"""Reading small written files back in tests."""


def read_text_file(spark, path: str) -> list[str]:
    """The lines of a small text file, read through the Hadoop FileSystem API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(conf).open(target)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        out = []
        line = reader.readLine()
        while line is not None:
            out.append(line)
            line = reader.readLine()
        return out
    finally:
        stream.close()
