"""Column expressions. All are JVM-native except for the Arrow UDF in ``json_patch``."""
