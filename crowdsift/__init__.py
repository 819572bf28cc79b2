"""crowdsift: Spark jobs that turn crowd-sourced classification records into analysis-ready tables.

A *classification* is one volunteer's answers to the tasks of a *workflow* about one or more
*subjects*. Records arrive from a SQL database or a message log with their browser metadata and
their answers still as JSON text. This package

* validates and flattens those payloads into three typed tables (classifications, metadata,
  annotations) using native Spark expressions over the VARIANT type,
* stores them as an Avro warehouse partitioned by project and workflow,
* joins them with each workflow's question, tool and answer wording into a flat labelled export
  written as CSV, and
* runs the same transforms on a Structured Streaming source, exactly once across restarts.

Modules:

``functions``  column expressions (payload parsing, text rendering, label lookups)
``operators``  DataFrame -> DataFrame transforms (normalisation, answers, labels, export)
``sources``    readers and writers (tables, JDBC, Avro warehouse, CSV)
``plans``      end-to-end batch jobs built from the above
``streaming``  message-log source, stream parsing and exactly-once sinks
``queries``    every job as a function of (spark, tables_dir) over a folder of input tables
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
