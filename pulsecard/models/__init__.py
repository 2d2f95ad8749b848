"""Statistical models of the survey data.

Where the method allows, Spark aggregates the surveys into sufficient statistics in a single pass,
and the model is fitted on those. Their size depends on the questionnaire and the lookup tables,
not on the number of surveys.
"""
