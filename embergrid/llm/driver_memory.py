"""Limit the Spark driver's memory footprint over a long series of queries."""

from contextlib import suppress

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from embergrid.llm.words import release_memory


def release_driver_memory(spark: SparkSession) -> str | None:
    """Release freed Python and JVM driver memory to the OS. Return the JVM's trim report, or None if unsupported.

    JIT-compiling the query planner allocates native memory, which the C allocator retains after it is freed.
    """
    release_memory()
    jvm = spark._jvm
    with suppress(Py4JError):
        arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
        arguments[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments[1] = "systemTrimNativeHeap"
        # The MBean server's implementation class is not public, so call it reflectively through its interface.
        methods = jvm.java.lang.Class.forName(
            "javax.management.MBeanServerConnection"
        ).getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        return invoke_method.invoke(
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer(),
            arguments,
        )
    return None
