-- The fact table under the warehouse's column names.
-- uses: fact_table
SELECT * RENAME (
    ruca1 AS RUCA1, units_sf AS Total_estimated_single_family_owner_occupied,
    units_mf AS Total_estimated_multi_family_owner_occupied,
    yoy AS YoY___change, qoq AS QoQ___change, mom AS MoM___change, avm_sf AS AVM_SF, avm_mf AS AVM_MF,
    avm_tot AS AVM_Tot
)
FROM fact_table
