"""Release unused native memory from the driver JVM during long-running jobs."""

from contextlib import suppress
from functools import cache

from py4j.java_gateway import JavaObject, JVMView
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession


def release_jvm_memory(spark: SparkSession) -> None:
    """Return the driver JVM's freed native memory to the OS, like ``jcmd System.trim_native_heap``.

    JIT-compiling Spark's planner briefly uses hundreds of megabytes, which the C allocator then
    retains. That memory counts against the container limit and cannot be garbage collected.
    This is a no-op on JVMs that do not support the command.
    """
    jvm = spark._jvm
    with suppress(Py4JError):
        arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
        arguments[0] = jvm.javax.management.ObjectName(
            "com.sun.management:type=DiagnosticCommand"
        )
        arguments[1] = "systemTrimNativeHeap"
        mbean_server = (
            jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
        )
        _get_invoke_method(jvm).invoke(mbean_server, arguments)


@cache
def _get_invoke_method(jvm: JVMView) -> JavaObject:
    """Look up ``MBeanServer.invoke`` by reflection, as Py4J can't access the implementing class."""
    methods = jvm.Class.forName("javax.management.MBeanServer").getMethods()
    return next(method for method in methods if method.getName() == "invoke")
