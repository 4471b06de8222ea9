"""End-to-end jobs that read persisted inputs, run the library's steps in order and write the results."""
