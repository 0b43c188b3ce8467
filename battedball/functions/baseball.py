"""Row-level pitch and swing features, shared by training and scoring."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from battedball import domain


def _lookup_group(value: Column, groups: Mapping[str, Sequence[str]]) -> Column:
    """Return the name of the group containing an exact match for ``value``, or null."""
    group_by_member = {
        member: name for name, members in groups.items() for member in members
    }
    lookup_map = F.map_from_arrays(
        F.lit(list(group_by_member)), F.lit(list(group_by_member.values()))
    )
    return F.try_element_at(lookup_map, value)


def pitch_category(pitch_type: Column) -> Column:
    """Map a pitch type to Fastball, Breaking or Offspeed, or to Other if unlisted or null."""
    return F.coalesce(
        _lookup_group(pitch_type, domain.PITCH_CATEGORIES), F.lit(domain.OTHER_PITCH)
    )


def outcome_group(result: Column) -> Column:
    """Map a result to its outcome group; unlisted results pass through unchanged."""
    return F.coalesce(_lookup_group(result, domain.OUTCOME_GROUPS), result)


def is_known_result(result: Column) -> Column:
    """Return whether the result is listed in ``OUTCOME_GROUPS``."""
    return _lookup_group(result, domain.OUTCOME_GROUPS).isNotNull()


def inside_pitch(px: Column) -> Column:
    """Return whether the pitch is inside to a right-handed batter; false if ``px`` is null."""
    return (px < 0).eqNullSafe(True)


def high_pitch(pz: Column) -> Column:
    """Return whether the pitch is high; false if ``pz`` is null."""
    return (pz > domain.HIGH_PITCH_THRESHOLD).eqNullSafe(True)


def low_pitch(pz: Column) -> Column:
    """Return whether the pitch is low; false if ``pz`` is null."""
    return (pz < domain.LOW_PITCH_THRESHOLD).eqNullSafe(True)


def swing_efficiency_ratio(bat_speed: Column, swing_length: Column) -> Column:
    """Return bat speed per foot of swing length, or null if the swing length is zero."""
    return F.try_divide(bat_speed, swing_length)


def speed_differential(bat_speed: Column, pitch_velocity: Column) -> Column:
    """Return bat speed minus pitch velocity."""
    return bat_speed - pitch_velocity
