"""Preparing text corpora for language-model training, as Spark jobs.

Operators take a DataFrame and return a DataFrame; :mod:`shelfwise.llm.jobs`
applies them to the tables of a folder.  Every operator reads only the columns
it names, so extra columns of any name do no harm.
"""
