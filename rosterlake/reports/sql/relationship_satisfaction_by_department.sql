select
    Department,
    round(100 * sum(RelationshipSatisfaction) / count(RelationshipSatisfaction)) / 100
        as avg_relationship_satisfaction
from staging_hr_employee
group by all
order by 2 desc nulls first, 1 nulls last
