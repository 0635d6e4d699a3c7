from hypothesis import settings

# Disable deadlines: lazy imports slow down the first example, which is unrelated to the property under test.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
