"""The inner loops of training, which run in the executors' JVMs because array operations are too slow for them.

The sources in ``java/`` are compiled on first use by Janino, which ships with Spark, so neither a JDK nor a
build step is needed. Janino does not support lambdas or generics. Split finding uses Java's Vector API, which Spark
enables on the driver and the executors.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
from functools import cache
from pathlib import Path

import numpy as np
from py4j.java_gateway import JavaGateway, JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wickline.models.trees import BINS, Trees
from wickline.settings import Boosting

_BOOST_UDF = "wickline_boost"
_PREDICT_UDF = "wickline_predict"
_install_lock = threading.Lock()


def new_java_instance(spark: SparkSession, class_name: str) -> JavaObject:
    """Instantiate a compiled class, adding its JAR to the session so that executors can load it too."""
    with _install_lock:
        spark.sql(f'ADD JAR "{_build_jar(spark.sparkContext._gateway)}"')
    return (
        spark._jsparkSession.sharedState()
        .jarClassLoader()
        .loadClass(f"wickline.models.{class_name}")
        .newInstance()
    )


def fit_boosted_trees(
    spark: SparkSession, bins: str, residuals: str, settings: Boosting
) -> Column:
    """Fit trees on the packed columns ``bins`` (row-major) and ``residuals``. Decode with :func:`unpack_trees`."""
    _register_udf(spark, _BOOST_UDF, "Booster$Function", "binary")
    return _call_boosting_udf(_BOOST_UDF, bins, residuals, settings)


def predicted(
    spark: SparkSession,
    bins: str,
    residuals: str,
    test_bins: str,
    mean: str,
    settings: Boosting,
) -> Column:
    """Fit as in :func:`fit_boosted_trees`, then predict ``mean`` plus the leaf values for each packed ``test_bins`` row."""
    _register_udf(spark, _PREDICT_UDF, "Booster$Prediction", "array<double>")
    return _call_boosting_udf(_PREDICT_UDF, bins, residuals, settings, test_bins, mean)


def unpack_trees(packed_trees: bytes, settings: Boosting) -> tuple[Trees, float]:
    """Decode a :func:`fit_boosted_trees` result into the trees and their residual sum of squares."""
    values = np.frombuffer(packed_trees)
    encoded_splits, gain, leaf = (
        values[:-1].reshape(settings.trees, 3, -1).swapaxes(0, 1)
    )
    feature, cut = np.divmod(encoded_splits[:, 1:].astype(np.int32), BINS)
    return (
        Trees(feature.astype(np.int16), cut.astype(np.uint8), gain[:, 1:], leaf.copy()),
        values[-1],
    )


def _register_udf(
    spark: SparkSession, udf_name: str, class_name: str, return_ddl: str
) -> None:
    return_type = spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(return_ddl)
    spark._jsparkSession.udf().register(
        udf_name, new_java_instance(spark, class_name), return_type
    )


def _call_boosting_udf(
    udf_name: str, bins: str, residuals: str, settings: Boosting, *extra_columns: str
) -> Column:
    hyperparameters = (
        settings.trees,
        settings.depth,
        float(settings.learning_rate),
        float(settings.l2_penalty),
    )
    result = F.call_function(
        udf_name, bins, residuals, *map(F.lit, hyperparameters), *extra_columns
    )
    return F.when(F.col(residuals).isNotNull(), result)


@cache
def _build_jar(gateway: JavaGateway) -> str:
    build_dir = tempfile.TemporaryDirectory(prefix="wickline-")
    atexit.register(build_dir.cleanup)
    janino = gateway.jvm.org.codehaus.janino
    java_file = gateway.jvm.java.io.File
    source_paths = sorted(Path(__file__).with_name("java").glob("*.java"))
    classes_dir = f"{build_dir.name}/classes"
    sources = gateway.new_array(java_file, len(source_paths))
    for index, path in enumerate(source_paths):
        sources[index] = java_file(str(path))
    compiler = janino.Compiler()
    compiler.setIClassLoader(janino.ClassLoaderIClassLoader())
    compiler.setDestinationDirectory(java_file(classes_dir), True)
    compiler.compile(sources)
    return shutil.make_archive(
        f"{build_dir.name}/{Path(build_dir.name).name}", "zip", classes_dir
    )
