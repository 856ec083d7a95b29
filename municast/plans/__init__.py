"""Jobs over a deployment's tables: each public function takes
``(spark, folder)`` and returns a DataFrame."""
