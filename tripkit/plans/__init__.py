"""Models, reports, questions, ingestion jobs and scoring built from the operators."""
