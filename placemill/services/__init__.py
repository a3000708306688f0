"""Jobs that call external services from the executors and store every response.

They only fetch. Jobs in ``placemill.plans`` read the responses when given the same output folder.
"""
