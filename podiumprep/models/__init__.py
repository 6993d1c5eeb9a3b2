"""Machine learning models, each fitted on aggregates or in a few passes and scored in the JVM."""
