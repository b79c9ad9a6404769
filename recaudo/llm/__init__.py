"""Text operators for preparing training data for language models.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies them to the standard tables of a data folder.  Spark deals
out and shuffles the work; numpy works on whole runs of documents in a task.
"""
