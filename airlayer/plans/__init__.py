"""Layer tables composed from the operators, as functions of the raw inputs.

Each ``(spark, folder)`` function reads the raw tables under ``folder`` and
returns the layer's DataFrame without running it.
"""
