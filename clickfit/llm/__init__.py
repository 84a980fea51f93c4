"""Operations that prepare text corpora for language-model training.

Each module holds one operation as a function of DataFrames, and a job that
applies it to a stored table.  Work on texts runs in Arrow batches, one pass
over whole texts; :mod:`.batches` slices the batches so that a task's memory
does not follow the length of its texts.
"""
