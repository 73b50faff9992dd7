"""Binary format decoders: the only place where data is processed in Python.

Finding frame boundaries requires reading length fields sequentially, which no Spark expression can
do. These operators do it per Arrow batch inside the file scan tasks, without a shuffle.
"""
