"""tenderlake: public procurement notices as Spark tables.

Turns landed eForms XML payloads and search-result pages into tables of
notices and party roles (buyer, winner, losing bidder, subcontractor), keeps
them current with hash-based change capture in batch and Structured
Streaming, and answers search, data-quality and company-portfolio questions
over them.

Sub-packages:

* ``functions`` -- column expressions (organisation numbers, text, hashing).
* ``sources``   -- readers for landed pages, payloads and stored state.
* ``operators`` -- DataFrame -> DataFrame transformations.
* ``sinks``     -- snapshot, changelog and archive writers.
* ``plans``     -- end-to-end jobs that read a table folder and return a result.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
