"""helpmatch: Spark jobs for a volunteer-matching service.

The package reads the service's tables (volunteers, skills, interests, cities,
requests for help, applications, staffing, a change feed of skill needs and
bulk sign-up forms) and answers the questions a coordinating team asks of
them: who fits which request, where skills fall short, how supply and demand
spread over cities and months, which identity codes are broken, and how the
tables change when requests are staffed, volunteers register or skill needs
are edited.

Every report is a function from DataFrames to DataFrames built from the
DataFrame API, so Catalyst plans it and the work runs on the executors.
Updates and loads decide everything before writing, write new tables into
fresh folders and never delete or overwrite what is already stored.
"""

__version__ = "0.1.0"
