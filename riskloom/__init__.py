"""Risk scores, recapture gaps and suspect lists for health-plan members, on Apache Spark."""

from riskloom.options import RunOptions
from riskloom.plans.build import Build, Strictness, Warehouse, build_marts
from riskloom.plans.recapture import RecapturePlan
from riskloom.plans.risk import RiskPlan
from riskloom.plans.suspecting import SuspectPlan
from riskloom.session import start_session
from riskloom.sources.inputs import Inputs

__all__ = [
    "Build",
    "Inputs",
    "RecapturePlan",
    "RiskPlan",
    "RunOptions",
    "Strictness",
    "SuspectPlan",
    "Warehouse",
    "build_marts",
    "start_session",
]
