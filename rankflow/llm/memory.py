"""Limit driver memory usage over a long sequence of jobs."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def release_native_memory(spark: SparkSession) -> bool:
    """Release the driver JVM's freed native memory to the OS. Return False if unsupported (before Java 17.0.9).

    Planning many queries causes heavy JIT compilation, and the C allocator retains the compiler's working memory:
    hundreds of megabytes that count against a container's limit. ``-XX:TrimNativeHeapInterval`` has the same
    effect, but can only be set at launch.
    """
    jvm = spark._jvm
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Use reflection: the class implementing this interface is not public, so Py4J cannot resolve the method.
    methods = jvm.java.lang.Class.forName(
        "javax.management.MBeanServer"
    ).getDeclaredMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
    except Py4JJavaError:
        return False
    return True
